"""Persist raw uploads as files in the landing zone and as records in a Parquet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS, RETURNS, union_feeds
from backhaul.operators.ranking import latest_per_group
from backhaul.operators.uploads import explode_records, split_files, uploaded_files
from backhaul.sources.landing import land_texts, list_landed_texts, upload_key
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import new_scratch_path


def land_uploads(uploads: DataFrame, landing_dir: str) -> int:
    """Write both files of each upload to the landing zone and return the number written.

    Uploads from the same second have the same object keys, so only the latest is written.
    """
    files = uploaded_files(uploads).withColumn(
        "object_key", upload_key("feed", "uploaded_at")
    )
    latest_files = latest_per_group(files, ["object_key"], ["uploaded_at", "upload_id"])
    return land_texts(latest_files, landing_dir).count()


def upload_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads into records with source, field-count status and known columns as strings."""
    known_headers = {**ORDERS.headers, **RETURNS.headers}
    files = split_files(uploaded_files(uploads)).withColumn(
        "width", F.array_size("header")
    )
    width_diff = F.array_size("fields") - F.col("width")
    record_shape = (
        F.when(width_diff < 0, "short").when(width_diff > 0, "long").otherwise("ok")
    )
    return explode_records(files, known_headers).select(
        "upload_id",
        "feed",
        "record_no",
        record_shape.alias("record_shape"),
        *known_headers
    )


def land_and_list_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each uploaded file under a timestamped name and list the landing zone's contents."""
    landing_dir = output_dir or new_scratch_path(spark, "landing")
    land_uploads(read_table(spark, data_dir, "csv_uploads"), landing_dir)
    listings = [
        list_landed_texts(spark, landing_dir, feed, prefix=feed.name) for feed in FEEDS
    ]
    return union_feeds(*listings).select("feed", "object_key", "size_bytes")


def parse_uploaded_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all uploaded CSV files into a Parquet archive partitioned by feed."""
    records = upload_records(read_table(spark, data_dir, "csv_uploads"))
    archive = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "archive"), "upload_records"
    )
    return archive.replace(records, partition_by=["feed"])
