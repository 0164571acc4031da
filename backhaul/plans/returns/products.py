"""Product-level return metrics: rates, time to return, reasons and spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backhaul.feeds import RETURNS
from backhaul.functions.dates import format_year_month, week_start
from backhaul.operators.lines import (
    current_orders,
    dated_events,
    days_to_first_return,
    orders_with_outcome,
    return_days,
)
from backhaul.operators.percentiles import cumulative_histogram, nearest_rank
from backhaul.operators.ranking import top_per_group
from backhaul.operators.skew import lookup
from backhaul.sources.tables import read_feeds


def compute_return_rates(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Compute each product's return rate and its order, returned order and customer counts."""
    return (
        orders_with_outcome(order_lines, return_lines)
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("returned").alias("n_returned"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        .withColumn("return_rate", F.col("n_returned") / F.col("n_orders"))
    )


def compute_return_delays(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum days from order to first return per product."""
    delays = (
        _get_returned_orders(order_lines, return_lines)
        .select("product_id", days_to_first_return().alias("days"))
        .dropna()
    )
    return (
        cumulative_histogram(delays, ["product_id"], "days")
        .groupBy("product_id")
        .agg(
            F.sum("n_at").alias("n_returned"),
            (F.sum(F.col("days") * F.col("n_at")) / F.sum("n_at")).alias("mean_days"),
            nearest_rank("days", 50).alias("p50_days"),
            nearest_rank("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def rank_monthly_top_products(
    order_lines: DataFrame, return_lines: DataFrame, n: int = 10
) -> DataFrame:
    """Rank each month's top ``n`` products by returned orders, with the top reason for each."""
    # Also count every return under a null reason, which serves as the total across all reasons.
    reason_or_total = F.explode(F.array(F.lit(None), "return_reason"))
    order_reasons = (
        dated_events(return_lines, RETURNS)
        .withColumns(
            {"return_month": format_year_month("event_date"), "reason": reason_or_total}
        )
        .select("order_id", "return_month", "reason")
        .distinct()
    )
    order_products = (
        current_orders(order_lines).select("order_id", "product_id").dropna()
    )
    reason_sort_key = F.when(
        F.col("reason").isNotNull(), F.struct(-F.col("count"), "reason")
    )
    monthly_counts = (
        lookup(order_reasons, order_products, ["order_id"], "inner")
        .groupBy("return_month", "product_id", "reason")
        .count()
        .groupBy("return_month", "product_id")
        .agg(
            F.max("count").alias("n_returned"),
            F.min_by("reason", reason_sort_key).alias("top_reason"),
        )
    )
    ranked = top_per_group(
        monthly_counts, ["return_month"], [F.desc("n_returned"), "product_id"], n
    )
    return ranked.select(
        "return_month", "place", "product_id", "n_returned", "top_reason"
    )


def count_weekly_returns(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Count returned orders per product and return week. Weeks start on Monday."""
    return_weeks = F.array_distinct(
        F.transform("return_days", lambda day: week_start(day))
    )
    return (
        _get_returned_orders(order_lines, return_lines)
        .select("product_id", F.explode(return_weeks).alias("return_week"))
        .groupBy("product_id", "return_week")
        .agg(F.count("*").alias("n_returned"))
    )


def flag_spikes(
    weekly_returns: DataFrame,
    baseline_weeks: int = 8,
    factor: float = 3,
    min_returns: int = 5,
) -> DataFrame:
    """Flag weekly return spikes against a trailing average. Missing weeks count as zero."""
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("return_week"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    n_returned = F.col("n_returned")
    return weekly_returns.withColumn(
        "baseline",
        F.zeroifnull(F.sum(n_returned).over(baseline_window)) / baseline_weeks,
    ).withColumn(
        "is_spike",
        (n_returned >= min_returns) & (n_returned > factor * F.col("baseline")),
    )


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate for each product."""
    return compute_return_rates(*read_feeds(spark, data_dir))


def days_to_return_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between order and first return for each product."""
    return compute_return_delays(*read_feeds(spark, data_dir))


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most returned products per month, with the most common reason for each."""
    return rank_monthly_top_products(*read_feeds(spark, data_dir))


def product_return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekly spikes in each product's returns to help detect defective lots."""
    return flag_spikes(count_weekly_returns(*read_feeds(spark, data_dir)))


def _get_returned_orders(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    orders = current_orders(order_lines).dropna(subset=["product_id"])
    return orders.join(return_days(return_lines), "order_id")
