"""Incrementally merge late-arriving rows into a snapshot, rewriting only the affected orders.

The table stores the snapshot rows plus a separate row for every return line, so an unmatched
return is retained until its order arrives. Each row carries the key of its source line.
A merge can therefore rejoin the affected order ids using only the table and the new lines,
without rereading the old feeds, and it writes nothing for any other id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, ORDERS, RETURNS, union_feeds
from backhaul.frames import union_all
from backhaul.operators.lines import clean, landed_before, filter_valid_order_ids
from backhaul.operators.skew import lookup, salted_lookup
from backhaul.operators.snapshot import join_returns, tag_source
from backhaul.sources.tables import read_feeds
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import materialize, new_scratch_path

_DEDUP_KEY = ("feed", *LINE_KEY)


def merge_lines(
    order_lines: DataFrame, return_lines: DataFrame, output_dir: str
) -> None:
    """Merge newly landed lines into the stored snapshot, creating it if it does not exist.

    The result equals a full rebuild from all lines so far. Previously merged lines are
    deduplicated, so the merge is idempotent.
    """
    store = _get_merged_store(order_lines.sparkSession, output_dir)
    lines = union_feeds(order_lines, filter_valid_order_ids(return_lines), clean)
    lines = lines.select(*_DEDUP_KEY, *ORDERS.columns, *RETURNS.value_columns)
    is_update = store.exists()
    if is_update:
        lines = materialize(_get_lines_to_rejoin(lines, store.read()))

    orders = lines.filter(F.col("feed") == ORDERS.name).select(
        *_DEDUP_KEY, *ORDERS.columns
    )
    returns = lines.filter(F.col("feed") == RETURNS.name)
    joined = join_returns(
        tag_source(orders, ORDERS),
        tag_source(returns.select(*RETURNS.columns), RETURNS),
    )
    store.apply(union_all([joined, returns]).withColumn("revised", F.lit(is_update)))


def merged_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot; ``revised`` flags rows written after the initial load."""
    return (
        _get_merged_store(spark, output_dir)
        .read()
        .filter(F.col("feed") == ORDERS.name)
        .drop(*_DEDUP_KEY)
    )


def read_pending_returns(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored returns whose order has not landed yet."""
    returns = (
        _get_merged_store(spark, output_dir)
        .read()
        .filter(F.col("feed") == RETURNS.name)
    )
    known_order_ids = merged_snapshot(spark, output_dir).select("order_id").distinct()
    return lookup(returns, known_order_ids, ["order_id"], "left_anti").select(
        *LINE_KEY, *RETURNS.columns
    )


def merge_late_rows_into_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Publish the rows landed before ``cutoff``, merge in the later ones and return the result.

    If the output directory already contains a snapshot as of ``cutoff``, only the merge runs.
    """
    output_dir = output_dir or new_scratch_path(spark, "late-rows")
    orders, returns = read_feeds(spark, data_dir)
    before_cutoff = landed_before(cutoff)
    if not _get_merged_store(spark, output_dir).exists():
        merge_lines(
            orders.filter(before_cutoff), returns.filter(before_cutoff), output_dir
        )
    merge_lines(
        orders.filter(~before_cutoff), returns.filter(~before_cutoff), output_dir
    )
    return merged_snapshot(spark, output_dir)


def _get_merged_store(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return IncrementalTable(
        spark, output_dir, "merged_snapshot", merge=_get_latest_revisions
    )


def _get_latest_revisions(parts: Sequence[DataFrame]) -> DataFrame:
    """Return each order id's rows from the latest part containing it, plus all null-id rows."""
    *older_parts, latest_part = (
        part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)
    )
    revisions = union_all([*older_parts[1:], latest_part])
    last_part_per_id = revisions.groupBy("order_id").agg(
        F.max("_part").alias("_last_part")
    )
    is_current = F.col("_part") >= F.zeroifnull("_last_part")
    current_rows = (
        salted_lookup(union_all(older_parts), last_part_per_id, ["order_id"])
        .filter(is_current)
        .drop("_last_part")
    )
    return current_rows.unionByName(latest_part).drop("_part")


def _get_lines_to_rejoin(new_lines: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the deduplicated union of the new lines and stored lines with the same order ids."""
    is_return = F.col("feed") == RETURNS.name
    masked_return_columns = {
        name: F.when(is_return, F.col(name)) for name in RETURNS.value_columns
    }
    stored_lines = stored_rows.withColumns(masked_return_columns).select(
        *new_lines.columns
    )
    affected_lines = salted_lookup(
        stored_lines, new_lines.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    # Stored rows with a null id are never replaced, so writing them again would add duplicates.
    is_null_id = F.col("order_id").isNull()
    new_null_id_lines = new_lines.filter(is_null_id).join(
        stored_lines.filter(is_null_id), list(_DEDUP_KEY), "left_anti"
    )
    return union_all(
        [new_lines.filter(~is_null_id), new_null_id_lines, affected_lines]
    ).distinct()
