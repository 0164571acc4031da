"""Incrementally maintain a table with the latest row for each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LANDING_ORDER, ORDERS
from backhaul.frames import union_all
from backhaul.functions.dates import extract_date
from backhaul.operators.lines import clean
from backhaul.operators.validation import split_incomplete
from backhaul.session import run_concurrently
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import new_scratch_path


def current_orders_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the current orders table, with one row per order as of the last completed load."""
    return IncrementalTable(spark, output_dir, "current_orders", merge=_keep_latest)


def lines_without_id(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the deduplicated table of lines rejected for a missing order id."""
    return IncrementalTable(
        spark,
        output_dir,
        "lines_without_id",
        merge=lambda parts: union_all(parts).distinct(),
    )


def upsert_orders(order_lines: DataFrame, output_dir: str) -> None:
    """Upsert one load of order lines into the current orders table.

    Each order takes all values, including nulls, from its latest line. That line is chosen by
    landing time rather than load order, so loads are idempotent and can be applied in any order.
    """
    spark = order_lines.sparkSession
    valid_lines, rejected_lines = split_incomplete(order_lines, ["order_id"])
    updates = clean(valid_lines, ORDERS).withColumn(
        "first_landed_at", F.col("landed_at")
    )
    run_concurrently(
        spark,
        [
            lambda: current_orders_table(spark, output_dir).apply(
                _keep_latest([updates])
            ),
            lambda: lines_without_id(spark, output_dir).apply(rejected_lines),
        ],
    )


def upsert_current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the orders feed one quarter at a time and return the resulting table."""
    output_dir = output_dir or new_scratch_path(spark, "current-orders")
    lines = read_table(spark, data_dir, ORDERS.table)
    # Apply the feed even if it is empty, so that the table is created.
    for load in _split_loads_by_quarter(lines) or [lines]:
        upsert_orders(load, output_dir)
    table = current_orders_table(spark, output_dir)
    current_orders = table.read_version(table.compact())
    return current_orders.select(
        *ORDERS.columns, "file_id", "landed_at", "first_landed_at"
    )


def _split_loads_by_quarter(lines: DataFrame) -> list[DataFrame]:
    """Split the lines into one load per calendar quarter, oldest first.

    Parquet predicate pushdown does not support TIMESTAMP_NTZ, so each load also filters on its
    ``file_id`` range.
    """
    quarter = F.trunc(extract_date("landed_at"), "quarter")
    file_id_ranges = lines.groupBy(quarter).agg(F.min("file_id"), F.max("file_id"))
    return [
        lines.filter(
            F.col("file_id").between(min_id, max_id) & (quarter == quarter_start)
        )
        for quarter_start, min_id, max_id in sorted(file_id_ranges.collect())
    ]


def _keep_latest(parts: Sequence[DataFrame]) -> DataFrame:
    latest = F.max(F.struct(*LANDING_ORDER, *ORDERS.value_columns))
    return (
        union_all(parts)
        .groupBy("order_id")
        .agg(latest.alias("latest"), F.min("first_landed_at").alias("first_landed_at"))
        .select("order_id", "latest.*", "first_landed_at")
    )
