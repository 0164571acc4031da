"""Order and return trends, and the aggregate cube used by the returns dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, RETURNS, union_feeds
from backhaul.functions.dates import extract_date, format_year_month, week_start
from backhaul.functions.text import blank_to_null, fold_spelling
from backhaul.operators.lines import (
    clean_identified,
    current_orders,
    dated_events,
    days_to_first_return,
    return_days,
    filter_valid_order_ids,
)
from backhaul.operators.skew import find_hot_keys, salted_join, sample_for_skew
from backhaul.sources.tables import read_feeds

COHORT_HORIZONS = (7, 14, 30, 60, 90)


def compute_daily_activity(
    order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Count distinct orders and returned orders per date, with rolling seven-day totals."""
    daily_counts = (
        union_feeds(order_lines, return_lines, dated_events)
        .groupBy("feed", "event_date")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    # Explode each day into the seven totals it contributes to, avoiding an unpartitioned window.
    exploded_counts = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("age") == 0

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    feed_filters = {feed.name: F.col("feed") == feed.name for feed in FEEDS}
    return (
        exploded_counts.groupBy(F.date_add("event_date", "age").alias("activity_date"))
        .agg(
            *[
                sum_if(is_feed & is_same_day).alias(f"n_{name}")
                for name, is_feed in feed_filters.items()
            ],
            *[
                sum_if(is_feed).alias(f"{name}_7d")
                for name, is_feed in feed_filters.items()
            ],
        )
        .filter(F.col("n_orders") + F.col("n_returns") > 0)
    )


def compute_cohort_curves(
    order_lines: DataFrame,
    return_lines: DataFrame,
    horizons: Sequence[int] = COHORT_HORIZONS,
) -> DataFrame:
    """Compute the cumulative return rate of each weekly order cohort at each horizon, in days.

    A rate is ``matured`` once the returns feed covers the full horizon for the week's last day.
    """
    delay_counts = (
        current_orders(order_lines)
        .dropna(subset=["order_date"])
        .join(return_days(return_lines), "order_id", "left")
        .groupBy(
            week_start("order_date").alias("order_week"),
            days_to_first_return().alias("days"),
        )
        .count()
    )
    returns_in_horizon = F.when(
        F.col("days") <= F.col("within_days"), F.col("count")
    ).otherwise(0)
    last_landed_date = return_lines.agg(extract_date(F.max("landed_at"))).scalar()
    is_matured = F.date_add("order_week", F.col("within_days") + 6) <= last_landed_date
    return (
        delay_counts.withColumn("within_days", F.explode(F.lit(list(horizons))))
        .groupBy("order_week", "within_days")
        .agg(
            F.sum("count").alias("n_orders"),
            F.sum(returns_in_horizon).alias("n_returned"),
        )
        .withColumn("return_rate", F.col("n_returned") / F.col("n_orders"))
        .withColumn("matured", F.coalesce(is_matured, F.lit(False)))
    )


def build_reason_cube(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Count matched snapshot rows and distinct orders by product, month and reason, with subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4, 2 and 1 mark a rolled-up product, month and reason.
    Both feeds are pre-aggregated by order ID and dimension, so duplicate lines become weights
    instead of fanning out the join.
    """
    order_counts = (
        filter_valid_order_ids(order_lines)
        .groupBy("order_id", blank_to_null("product_id").alias("product_id"))
        .agg(F.count("*").alias("order_rows"))
    )
    return_counts = (
        clean_identified(return_lines, RETURNS)
        .groupBy(
            "order_id",
            format_year_month("return_date").alias("return_month"),
            fold_spelling("return_reason").alias("reason"),
        )
        .agg(F.count("*").alias("return_rows"))
    )
    dimensions = ["product_id", "return_month", "reason"]
    samples = [
        sample_for_skew(filter_valid_order_ids(lines))
        for lines in (order_lines, return_lines)
    ]
    return (
        salted_join(
            order_counts,
            return_counts,
            ["order_id"],
            find_hot_keys(["order_id"], *samples),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum(F.col("order_rows") * F.col("return_rows")).alias("n_rows"),
            F.count_distinct("order_id").alias("n_orders"),
        )
        .select("rolled_up", *dimensions, "n_rows", "n_orders")
    )


def daily_orders_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and returns per day, with rolling seven-day totals."""
    return compute_daily_activity(*read_feeds(spark, data_dir))


def return_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weekly order cohort's return rate at 7, 14, 30, 60 and 90 days."""
    return compute_cohort_curves(*read_feeds(spark, data_dir))


def return_reason_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by product, month and reason, with all subtotals."""
    return build_reason_cube(*read_feeds(spark, data_dir))
