"""Join all uploaded file pairs in one job by including the upload ID in the join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import Feed, run_for_both_feeds
from backhaul.operators.snapshot import build_snapshot_from_lines, with_snake_case_names
from backhaul.operators.uploads import (
    accepted_files,
    explode_records,
    with_header_status,
)
from backhaul.session import run_concurrently
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path


def joined_uploads(uploads: DataFrame) -> DataFrame:
    """Build snapshot rows, tagged with ``upload_id``, for each upload with valid headers."""

    def parse_feed(feed: Feed) -> DataFrame:
        records = explode_records(accepted_files(uploads, feed), feed.headers)
        return materialize(records.select("upload_id", *feed.columns))

    orders, returns = run_for_both_feeds(uploads.sparkSession, parse_feed)
    return build_snapshot_from_lines(orders, returns, within=["upload_id"])


def write_validation_results(uploads: DataFrame, output_dir: str) -> None:
    """Write each upload's validation ``status`` and failing columns to ``upload_verdicts``."""
    validation_results = with_header_status(uploads).select(
        "upload_id",
        "uploaded_at",
        (F.col("status") != "ok").alias("refused"),
        "status",
        "problem_columns",
    )
    VersionedTable(uploads.sparkSession, output_dir, "upload_verdicts").write(
        validation_results
    )


def join_uploaded_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each uploaded file pair. Rejected uploads are recorded and do not block the others."""
    output_dir = output_dir or new_scratch_path(spark, "uploaded-pairs")
    uploads = read_table(spark, data_dir, "csv_uploads")
    store = VersionedTable(spark, output_dir, "upload_snapshots")
    joined_df, _ = run_concurrently(
        spark,
        [
            lambda: store.replace(joined_uploads(uploads)),
            lambda: write_validation_results(uploads, output_dir),
        ],
    )
    return with_snake_case_names(joined_df)
