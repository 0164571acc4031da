"""Column profiles, arrival lag metrics and date consistency checks for the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, LINE_KEY, RETURNS, Feed, union_feeds
from backhaul.frames import create_literal_df
from backhaul.functions.dates import extract_date, format_year_month
from backhaul.operators.lines import clean, current_orders, dated_events
from backhaul.operators.percentiles import cumulative_histogram, nearest_rank
from backhaul.operators.skew import salted_lookup
from backhaul.sources.tables import read_feeds

LATE_AFTER_DAYS = 7


def profile_columns(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Compute blank and distinct counts, lengths and the most frequent value of every CSV column.

    Each feed is scanned once and aggregated to value counts, from which all metrics are derived.
    """
    feed_columns = [(feed.name, name) for feed in FEEDS for name in feed.columns]

    def unpivot_columns(lines: DataFrame, feed: Feed) -> DataFrame:
        offset = feed_columns.index((feed.name, feed.columns[0]))
        unpivoted = lines.select(
            F.posexplode(F.array(*feed.columns)).alias("column_no", "value")
        )
        return unpivoted.withColumn("column_no", F.col("column_no") + offset)

    value, count = F.col("value"), F.col("count")
    length = F.when(value != "", F.length(value))
    most_frequent = F.min(
        F.when(value != "", F.struct((-count).alias("rarity"), value))
    )
    profiles = (
        union_feeds(order_lines, return_lines, unpivot_columns)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(value.isNull(), count)).alias("n_null"),
            F.sum(F.when(value == "", count)).alias("n_empty"),
            F.count(length).alias("n_distinct"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
    )
    all_columns = create_literal_df(
        order_lines.sparkSession,
        [
            (column_no, *feed_column)
            for column_no, feed_column in enumerate(feed_columns)
        ],
        "column_no int, feed string, column_name string",
    )
    count_columns = ["n_rows", "n_null", "n_empty", "n_distinct", "top_rows"]
    return (
        all_columns.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def compute_arrival_lag(
    order_lines: DataFrame,
    return_lines: DataFrame,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Summarize the lag in days from event date to first arrival, per feed and month."""
    lags = (
        union_feeds(order_lines, return_lines, dated_events)
        .groupBy("feed", "order_id", "event_date")
        .agg(F.datediff(extract_date(F.min("landed_at")), "event_date").alias("lag"))
        .withColumn("event_month", format_year_month("event_date"))
    )
    group_keys = ["feed", "event_month"]
    late_count = F.when(F.col("lag") > late_after_days, F.col("n_at")).otherwise(0)
    return (
        cumulative_histogram(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_at").alias("n_events"),
            F.sum(late_count).alias("n_late"),
            nearest_rank("lag", 50).alias("p50_days"),
            nearest_rank("lag", 99).alias("p99_days"),
            F.max("lag").alias("max_days"),
        )
    )


def find_misdated_returns(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Find return lines dated before their order date or after their landing date."""
    returns = clean(return_lines, RETURNS).dropna(subset=["return_date"])
    order_dates = current_orders(order_lines).select("order_id", "order_date")
    before_order = F.coalesce(F.col("return_date") < F.col("order_date"), F.lit(False))
    return (
        salted_lookup(returns, order_dates, ["order_id"])
        .select(
            *LINE_KEY,
            "order_id",
            "order_date",
            "return_date",
            before_order.alias("before_order"),
            (F.col("return_date") > extract_date("landed_at")).alias("after_landing"),
        )
        .filter(F.col("before_order") | F.col("after_landing"))
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV column of both feeds."""
    return profile_columns(*read_feeds(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of orders and returns to tell when a month's data is complete."""
    return compute_arrival_lag(*read_feeds(spark, data_dir))


def impossible_return_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns dated before their order date or after their file's landing date."""
    return find_misdated_returns(*read_feeds(spark, data_dir))
