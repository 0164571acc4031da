"""Expose the snapshot as a catalog table that analysts can query by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.text import column
from backhaul.operators.lines import landed_before
from backhaul.operators.snapshot import with_snake_case_names
from backhaul.plans.publishing.snapshot import (
    publish_lines,
    read_snapshot,
    register_snapshot,
    get_snapshot_store,
)
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName, register_table, run_sql
from backhaul.sources.tables import read_feeds
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import new_scratch_path

DEFAULT_QUERY = 'SELECT * FROM "default"."joined_data" LIMIT 10'


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, row count and non-null count in a single scan."""
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(column(name)).alias("n_filled"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def register_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = SNAPSHOT_TABLE.database,
    table: str = SNAPSHOT_TABLE.table,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Register the snapshot as of ``cutoff``, overwrite it with all rows and describe the table."""
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    table_name = TableName(database, table)
    orders, returns = read_feeds(spark, data_dir)
    if not get_snapshot_store(spark, output_dir).exists():
        is_before_cutoff = landed_before(cutoff)
        publish_lines(
            orders.filter(is_before_cutoff),
            returns.filter(is_before_cutoff),
            output_dir,
            table_name,
        )
    _publish_or_keep(orders, returns, output_dir, table_name)
    return describe_columns(spark.table(str(table_name)))


def query_snapshot_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text: str = DEFAULT_QUERY,
) -> DataFrame:
    """Publish the snapshot as ``default.joined_data`` and answer a SQL text over it."""
    output_dir = output_dir or new_scratch_path(spark, "sql")
    _publish_or_keep(*read_feeds(spark, data_dir), output_dir, SNAPSHOT_TABLE)
    return with_snake_case_names(run_sql(spark, text))


def _publish_or_keep(
    orders: DataFrame, returns: DataFrame, output_dir: str, table: TableName
) -> None:
    """Publish a new snapshot as ``table``. With no orders, use the existing one or an empty one."""
    spark = orders.sparkSession
    if publish_lines(orders, returns, output_dir, table):
        return
    if get_snapshot_store(spark, output_dir).exists():
        register_snapshot(spark, output_dir, table)
    else:
        empty_df = read_snapshot(spark, output_dir, missing_ok=True)
        placeholder = VersionedTable(spark, output_dir, "empty_snapshot").write(
            empty_df
        )
        register_table(spark, table, placeholder.path)
