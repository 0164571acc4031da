"""Export the snapshot in each file format that consumers query directly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.frames import union_all
from backhaul.operators.snapshot import build_snapshot_from_lines, with_snake_case_names
from backhaul.session import run_concurrently
from backhaul.sources.formats import FORMATS
from backhaul.sources.tables import read_feeds
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import new_scratch_path


def write_copies(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to one subdirectory per format and return the union, tagged by ``file_format``.

    The input is computed once and written as Parquet, then converted to the other formats. JSON
    and CSV part files are gzipped because uncompressed they are twenty times the size of Parquet.
    """
    spark = df.sparkSession

    def write_copy(source_df: DataFrame, file_format: str) -> DataFrame:
        table = VersionedTable(
            spark, output_dir, file_format, file_format=file_format, compress_text=True
        )
        return table.replace(source_df)

    copies = {"parquet": write_copy(df, "parquet")}
    other_formats = [fmt for fmt in FORMATS if fmt not in copies]
    converted = run_concurrently(
        spark, [partial(write_copy, copies["parquet"], fmt) for fmt in other_formats]
    )
    copies.update(zip(other_formats, converted))
    return union_all(
        [copies[fmt].withColumn("file_format", F.lit(fmt)) for fmt in FORMATS]
    )


def scan_snapshot_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshot as Parquet, JSON, CSV and ORC and summarize each copy by return reason."""
    snapshot = build_snapshot_from_lines(*read_feeds(spark, data_dir))
    copies = write_copies(snapshot, output_dir or new_scratch_path(spark, "formats"))
    return (
        with_snake_case_names(copies)
        .groupBy("file_format", "return_reason")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("return_source").alias("n_matched"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("order_date").alias("first_order_date"),
            F.max("return_date").alias("last_return_date"),
        )
    )
