"""Change data capture for downstream consumers: snapshot rows added or removed by a publish."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS, RETURNS, Feed
from backhaul.frames import union_all
from backhaul.functions.text import column
from backhaul.operators.lines import clean, landed_before, filter_valid_order_ids
from backhaul.operators.skew import salted_lookup
from backhaul.operators.snapshot import TIMESTAMP_COLUMN, join_returns, tag_source
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct changed rows, with ``row_change`` as the new count minus the old count."""
    signed_rows = union_all(
        [old.withColumn("_sign", F.lit(-1)), new.withColumn("_sign", F.lit(1))]
    )
    value_columns = map(column, signed_rows.drop("_sign", TIMESTAMP_COLUMN).columns)
    return (
        signed_rows.groupBy(*value_columns)
        .agg(F.sum("_sign").alias("row_change"))
        .filter("row_change != 0")
    )


def get_changes_since(
    order_lines: DataFrame, return_lines: DataFrame, cutoff: date | datetime
) -> DataFrame:
    """Compute ``diff_snapshots`` between ``cutoff`` and now without building either snapshot.

    A snapshot row's count is the product of the counts of its order line and its return line.
    Identical lines are therefore counted, both landed before ``cutoff`` and in total, and only the
    orders that may have changed are joined.
    """
    is_before_cutoff = landed_before(cutoff)

    def count_occurrences(lines: DataFrame, feed: Feed) -> DataFrame:
        counts = F.struct(
            F.count_if(is_before_cutoff).alias("then"), F.count("*").alias("now")
        )
        return clean(lines, feed).groupBy(*feed.columns).agg(counts.alias(feed.name))

    return_counts = materialize(
        count_occurrences(filter_valid_order_ids(return_lines), RETURNS)
    )
    ids_with_new_returns = (
        return_counts.groupBy("order_id")
        .agg(F.sum("returns.then").alias("then"), F.sum("returns.now").alias("now"))
        .filter(F.col("now") > F.col("then"))
    )
    affected_lines = salted_lookup(
        order_lines.filter(is_before_cutoff),
        ids_with_new_returns,
        ["order_id"],
        "left_semi",
    )
    order_counts = materialize(
        count_occurrences(
            affected_lines.unionByName(order_lines.filter(~is_before_cutoff)), ORDERS
        )
    )

    # An order's first return replaces its unmatched row, so treat that row as a deleted return.
    deleted_counts = F.struct(F.lit(1).alias("then"), F.lit(0).alias("now"))
    previously_unmatched = ids_with_new_returns.filter(F.col("then") == 0).select(
        "order_id", deleted_counts.alias("returns")
    )
    old_count, new_count = (
        F.col("orders")[as_of] * F.coalesce(F.col("returns")[as_of], F.lit(1))
        for as_of in ("then", "now")
    )
    return (
        join_returns(
            order_counts,
            union_all([tag_source(return_counts, RETURNS), previously_unmatched]),
        )
        .withColumn("row_change", new_count - old_count)
        .filter(F.col("row_change") != 0)
        .drop("orders", "returns")
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Return the rows that differ between the current snapshot and the one as of ``cutoff``."""
    return get_changes_since(*read_feeds(spark, data_dir), cutoff)
