"""Partition the snapshot by order month, so that updates overwrite only changed partitions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS
from backhaul.frames import create_literal_df
from backhaul.functions.dates import format_year_month, parse_date
from backhaul.operators.lines import landed_before, filter_valid_order_ids
from backhaul.operators.skew import salted_lookup
from backhaul.operators.snapshot import build_snapshot_from_lines
from backhaul.sources.catalog import TableName, register_partitions
from backhaul.sources.tables import read_feeds
from backhaul.sources.versioned import PartitionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

UNKNOWN_MONTH = "unknown"

_SUMMARY_SCHEMA = (
    "order_month string, n_rows bigint, n_matched bigint, rewritten boolean"
)


def get_monthly_store(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the partitioned table that stores the monthly snapshot under ``output_dir``."""
    return PartitionedTable(spark, output_dir, "joined_by_month", by="order_month")


def find_changed_months(
    order_lines: DataFrame, return_lines: DataFrame, since: date | datetime
) -> list[str]:
    """Return the order months with orders or returns that landed at or after ``since``.

    The collected result is small: at most one value per calendar month.
    """
    before_cutoff = landed_before(since)
    newly_returned_ids = (
        filter_valid_order_ids(return_lines.filter(~before_cutoff))
        .select("order_id")
        .distinct()
    )
    affected_orders = salted_lookup(
        order_lines.filter(before_cutoff), newly_returned_ids, ["order_id"], "left_semi"
    )
    changed_orders = affected_orders.unionByName(order_lines.filter(~before_cutoff))
    months = changed_orders.select(_order_month(parse_date("order_date"))).distinct()
    return sorted(month for (month,) in months.collect())


def publish_months(
    order_lines: DataFrame,
    return_lines: DataFrame,
    output_dir: str,
    since: date | datetime | None = None,
    table: TableName | None = None,
) -> list[str]:
    """Publish the monthly snapshot of the full feeds and return the months written.

    If ``since``, the stored snapshot's high-water mark, is given, only orders in changed months
    are joined and written. If ``table`` is given, all partitions stay registered in the catalog.
    """
    if since is not None:
        months = find_changed_months(order_lines, return_lines, since)
        if not months:
            return []
        order_lines = order_lines.filter(
            _order_month(parse_date("order_date")).isin(months)
        )
        # Materialize so the orders are scanned once and Spark knows if their ids can be broadcast.
        order_lines = materialize(order_lines.select(ORDERS.columns))
        affected_ids = order_lines.select("order_id").distinct()
        return_lines = materialize(
            salted_lookup(return_lines, affected_ids, ["order_id"], "left_semi")
        )
    store = get_monthly_store(order_lines.sparkSession, output_dir)
    snapshot = build_snapshot_from_lines(order_lines, return_lines).withColumn(
        store.by, _order_month("order_date")
    )
    # Rebalance so each month's file count depends on its size, not on the number of tasks.
    written_months = store.replace_partitions(snapshot.hint("rebalance", store.by))
    if table and written_months:
        register_partitions(table, store)
    return written_months


def publish_monthly_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Publish by month as of ``cutoff``, apply later rows and report which months were rewritten.

    If the output directory already contains a snapshot as of ``cutoff``, only the update runs.
    """
    output_dir = output_dir or new_scratch_path(spark, "monthly")
    store = get_monthly_store(spark, output_dir)
    orders, returns = read_feeds(spark, data_dir)
    if not store.exists():
        before_cutoff = landed_before(cutoff)
        publish_months(
            orders.filter(before_cutoff), returns.filter(before_cutoff), output_dir
        )
    rewritten_months = publish_months(orders, returns, output_dir, since=cutoff)
    if not store.folders():
        return create_literal_df(spark, [], _SUMMARY_SCHEMA)
    return (
        store.read()
        .groupBy("order_month")
        .agg(F.count("*").alias("n_rows"), F.count("return_source").alias("n_matched"))
        .withColumn("rewritten", F.col("order_month").isin(rewritten_months))
    )


def _order_month(order_date: Column | str) -> Column:
    return F.coalesce(format_year_month(order_date), F.lit(UNKNOWN_MONTH))
