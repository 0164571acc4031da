"""Row and error counts for both feeds over a 24-hour sliding window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import Feed, union_feeds
from backhaul.functions.dates import parse_date, period_start
from backhaul.functions.text import is_blank
from backhaul.sources.tables import stream_feeds
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.ledger import Ledger, Report

WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(hours=6)


def flag_missing_fields(
    order_lines_df: DataFrame, return_lines_df: DataFrame
) -> DataFrame:
    """Return each line's feed, landing time and missing-field flags for ``QUALITY_WINDOWS``."""

    def flag_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
        is_date_missing = parse_date(feed.date_column).isNull().alias("no_date")
        return lines_df.select(
            "landed_at", is_blank("order_id").alias("no_id"), is_date_missing
        )

    return union_feeds(order_lines_df, return_lines_df, flag_lines)


def stream_feed_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_through: datetime | None = None,
) -> DataFrame:
    """Monitor both feeds' row and error counts in 24-hour windows that slide every six hours."""
    ledger = Ledger(
        spark, output_dir or new_scratch_path(spark, "quality-windows"), QUALITY_WINDOWS
    )
    return ledger.catch_up(
        flag_missing_fields(*stream_feeds(spark, data_dir)), complete_through
    )


def _compute_partial_counts(faults: DataFrame) -> DataFrame:
    """Pre-aggregate lines per slide interval, so only the counts are exploded across windows."""
    window_starts = [
        F.col("step") - WINDOW_SLIDE * n for n in range(WINDOW_LENGTH // WINDOW_SLIDE)
    ]
    return (
        faults.groupBy("feed", period_start("landed_at", WINDOW_SLIDE).alias("step"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("no_id").alias("n_no_id"),
            F.count_if("no_date").alias("n_no_date"),
            F.max("landed_at").alias("last_at"),
        )
        .withColumn("window_start", F.explode(F.array(window_starts)))
        .drop("step")
    )


def _compute_window_counts(partial_counts: DataFrame) -> DataFrame:
    window_end = (F.col("window_start") + WINDOW_LENGTH).alias("window_end")
    return (
        partial_counts.groupBy("feed", "window_start", window_end)
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "n_no_id", "n_no_date")])
        .withColumn("due_at", F.col("window_end"))
    )


QUALITY_WINDOWS = Report(
    "quality_windows",
    ["feed", "window_start"],
    _compute_partial_counts,
    _compute_window_counts,
)
