"""Clean archived feed lines and deduplicate them to one row per order."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.feeds import LANDING_ORDER, ORDERS, Feed
from backhaul.functions.dates import timestamp_ntz_literal, parse_date
from backhaul.functions.text import blank_to_null
from backhaul.operators.ranking import latest_per_group


def landed_before(cutoff: date | datetime) -> Column:
    """Return a predicate for lines that landed before a UTC timestamp or the start of a date."""
    return F.col("landed_at") < timestamp_ntz_literal(cutoff)


def filter_valid_order_ids(lines: DataFrame) -> DataFrame:
    """Drop lines with a null or empty order id. The filter is pushed down to the Parquet scan."""
    return lines.filter(F.col("order_id") != "")


def clean(lines: DataFrame, feed: Feed) -> DataFrame:
    """Convert empty strings to null and parse the date. Other columns are unchanged."""
    return _clean_values(lines, feed).withColumn("order_id", blank_to_null("order_id"))


def clean_identified(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the cleaned lines that have an order id.

    The id column is not modified, so a table bucketed by it needs no shuffle.
    """
    return _clean_values(filter_valid_order_ids(lines), feed)


def current_orders(order_lines: DataFrame) -> DataFrame:
    """Return the latest cleaned line for each order id, since resent lines contain corrections."""
    return latest_per_group(
        clean_identified(order_lines, ORDERS), ["order_id"], LANDING_ORDER
    )


def orders_with_outcome(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return current orders with ``returned`` and ``first_return_date``.

    Both sides are reduced to one row per id first, so the join has no skew and reuses their
    partitioning.
    """
    first_returns = (
        filter_valid_order_ids(return_lines)
        .groupBy("order_id")
        .agg(F.min(parse_date("return_date")).alias("first_return_date"))
        .withColumn("returned", F.lit(True))
    )
    orders = current_orders(order_lines)
    return orders.join(first_returns, "order_id", "left").fillna({"returned": False})


def dated_events(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return cleaned lines with an order id and a valid date, renamed to ``event_date``."""
    events = clean_identified(lines, feed).withColumnRenamed(
        feed.date_column, "event_date"
    )
    return events.filter(F.col("event_date").isNotNull())


def return_days(return_lines: DataFrame) -> DataFrame:
    """Collect the distinct return dates of each order id into ``return_days``.

    The array size is bounded because it holds at most one entry per calendar day.
    """
    return_dates = F.collect_set(parse_date("return_date")).alias("return_days")
    return filter_valid_order_ids(return_lines).groupBy("order_id").agg(return_dates)


def days_to_first_return() -> Column:
    """Return days from ``order_date`` to the first of ``return_days`` on or after it, or null."""
    valid_dates = F.filter("return_days", lambda day: day >= F.col("order_date"))
    return F.datediff(F.array_min(valid_dates), "order_date")


def _clean_values(lines: DataFrame, feed: Feed) -> DataFrame:
    cleaned_cols = {name: blank_to_null(name) for name in feed.value_columns}
    return lines.withColumns(
        cleaned_cols | {feed.date_column: parse_date(feed.date_column)}
    )
