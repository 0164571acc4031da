"""Readers for the input tables, each a ``NAME.parquet`` file or folder in the data folder.

==================  ==============================================================
``order_feed``      one row per data line of a landed orders file, as strings
``return_feed``     the same for returns files
``feed_files``      the object listing of the two landing buckets
``csv_uploads``     pairs of files submitted through the upload form, as full text
``arrival_notices`` storage events for new objects, delivered at least once
``run_requests``    requests to join one orders file to one returns file
``run_polls``       status polls of job runs
``workflow_steps``  the steps that each workflow execution entered
==================  ==============================================================
"""

from pyspark.sql import DataFrame, SparkSession

from backhaul.feeds import ORDERS, RETURNS
from backhaul.sources.storage import is_single_file, join_path

# By default a file stream skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived lines of the orders and returns feeds."""
    return read_table(spark, data_dir, ORDERS.table), read_table(
        spark, data_dir, RETURNS.table
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later."""
    schema = read_table(spark, data_dir, name).schema
    path = join_path(data_dir, f"{name}.parquet")
    if is_single_file(spark, path):
        # File streams reject a path to a single file but accept a glob that matches it.
        path = join_path(data_dir, f"{{{name}.parquet}}")
    return spark.readStream.schema(schema).options(**MAX_FILE_AGE_OPTIONS).parquet(path)


def stream_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived lines of the orders and returns feeds as streams."""
    return stream_table(spark, data_dir, ORDERS.table), stream_table(
        spark, data_dir, RETURNS.table
    )
