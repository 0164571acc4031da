"""Heavy hitters in the orders feed and the distribution of return delays."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS, RETURNS
from backhaul.functions.dates import format_year_month
from backhaul.functions.sketches import merge_salt
from backhaul.functions.text import blank_to_null
from backhaul.operators.lines import dated_events, filter_valid_order_ids
from backhaul.operators.percentiles import cumulative_histogram, nearest_rank
from backhaul.operators.skew import find_hot_keys, salted_join, sample_for_skew
from backhaul.sources.tables import read_feeds, read_table

PERCENTILES = (25, 50, 75, 90, 99)
ALL_MONTHS = "all"


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Estimate counts of non-blank values that make up at least ``share`` of a string column.

    Builds one frequent-items sketch per column in a single scan, without shuffling raw values.
    The sketch is sized to keep the error within ``share / 5`` of the row count. The reporting
    threshold is ``0.75 * share``, so every value at or above ``share`` is included and every value
    below ``share / 2`` is excluded.
    """
    max_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    aliases = {f"slot_{index}": name for index, name in enumerate(columns)}
    partial_sketches = (
        df.select(
            merge_salt().alias("lane"),
            *[blank_to_null(name).alias(alias) for alias, name in aliases.items()],
        )
        .groupBy("lane")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.expr(f"approx_top_k_accumulate({alias}, {max_tracked})").alias(alias)
                for alias in aliases
            ],
        )
    )
    top_k_sql = "approx_top_k_estimate(approx_top_k_combine({}, {}), {})"
    # Spark cannot combine zero sketches. Grouping by a constant yields no groups on empty input.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n_rows").alias("_total"),
        *[
            F.expr(top_k_sql.format(alias, max_tracked, top_k)).alias(aliases[alias])
            for alias in aliases
        ],
    )
    return (
        merged_sketches.unpivot(["_total"], list(columns), "column_name", "items")
        .select("_total", "column_name", F.inline("items"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * share * F.col("_total"))
        )
        .drop("_total")
        .withColumnsRenamed({"item": "key_value", "count": "approx_rows"})
    )


def compute_delay_quantiles(
    order_lines: DataFrame,
    return_lines: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute percentiles of the snapshot's order-to-return delay, per order month and for ``all``.

    Delays are whole days, so an exact histogram is as compact and mergeable as a quantile sketch.
    Duplicate lines are aggregated before the join and their counts are used as weights.
    """
    orders, returns = (
        dated_events(lines, feed)
        .groupBy("order_id", F.col("event_date").alias(feed.date_column))
        .agg(F.count("*").alias(f"n_{feed.name}"))
        for lines, feed in ((order_lines, ORDERS), (return_lines, RETURNS))
    )
    samples = [
        sample_for_skew(filter_valid_order_ids(lines))
        for lines in (order_lines, return_lines)
    ]
    delays = salted_join(
        orders, returns, ["order_id"], find_hot_keys(["order_id"], *samples)
    ).select(
        F.explode(F.array(format_year_month("order_date"), F.lit(ALL_MONTHS))).alias(
            "order_month"
        ),
        F.datediff("return_date", "order_date").alias("days"),
        (F.col("n_orders") * F.col("n_returns")).alias("copies"),
    )
    return (
        cumulative_histogram(delays, ["order_month"], "days", weight=F.col("copies"))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .groupBy("order_month", "pct")
        .agg(
            F.sum("n_at").alias("n_rows"),
            nearest_rank("days", F.col("pct")).alias("delay_days"),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent IDs in orders, such as placeholders, shared accounts and popular products."""
    orders = read_table(spark, data_dir, ORDERS.table)
    return find_heavy_hitters(orders, ["order_id", "customer_id", "product_id"])


def approx_return_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the days from order to return, per order month and overall."""
    return compute_delay_quantiles(*read_feeds(spark, data_dir))
