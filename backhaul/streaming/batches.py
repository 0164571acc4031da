"""Readiness detection for delivery batches: feed pairing with a timeout, and upload bursts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, Feed
from backhaul.functions.dates import period_start
from backhaul.operators.listing import filter_batched_deliveries
from backhaul.sources.tables import stream_table
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.ledger import Ledger, Report

# Polling for a batch's other file runs every 30 seconds and times out after five intervals.
PAIRING_TIMEOUT = 5 * timedelta(seconds=30)


def stream_pair_wait(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_through: datetime | None = None,
) -> DataFrame:
    """Wait up to 150 seconds for each batch's other file, then mark it ready or timed out."""
    ledger = Ledger(
        spark, output_dir or new_scratch_path(spark, "pair-wait"), PAIR_DECISIONS
    )
    return ledger.catch_up(
        stream_table(spark, data_dir, "feed_files"), complete_through
    )


def stream_upload_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_through: datetime | None = None,
) -> DataFrame:
    """Debounce each batch's uploads by grouping them into bursts that each trigger one run."""
    ledger = Ledger(
        spark, output_dir or new_scratch_path(spark, "bursts"), UPLOAD_BURSTS
    )
    return ledger.catch_up(
        stream_table(spark, data_dir, "feed_files"), complete_through
    )


def first_arrivals(files: DataFrame) -> DataFrame:
    """Return each batch's earliest ``orders_at`` and ``returns_at`` and its latest ``last_at``."""
    min_times = [
        F.min(F.when(_is_feed(feed), F.col("modified_at"))).alias(_at(feed))
        for feed in FEEDS
    ]
    max_time = F.max("modified_at").alias("last_at")
    return (
        filter_batched_deliveries(files).groupBy("batch_id").agg(*min_times, max_time)
    )


def arrived_in_time() -> Column:
    """Return whether a ``first_arrivals`` row has both feeds, at most ``PAIRING_TIMEOUT`` apart."""
    return (
        F.abs(F.col("orders_at") - F.col("returns_at")) <= PAIRING_TIMEOUT
    ).eqNullSafe(True)


def _compute_pair_decisions(arrivals: DataFrame) -> DataFrame:
    """Return one row per ready batch and one per timed-out feed. Re-uploads are ignored."""

    def build_decision(
        name: str, status: str, feeds: tuple[Feed, ...], due_at: Column
    ) -> Column:
        times = [
            F.when(F.lit(feed in feeds), F.col(_at(feed))).alias(_at(feed))
            for feed in FEEDS
        ]
        labels = F.lit(name).alias("feeds"), F.lit(status).alias("status")
        return F.struct(*labels, *times, due_at.alias("due_at"))

    ready = [build_decision("both", "ready", FEEDS, F.greatest(*map(_at, FEEDS)))]
    timeouts = [
        build_decision(
            feed.name, "timed_out", (feed,), F.col(_at(feed)) + PAIRING_TIMEOUT
        )
        for feed in FEEDS
    ]
    decisions = F.when(arrived_in_time(), F.array(ready)).otherwise(F.array(timeouts))
    return (
        arrivals.groupBy("batch_id")
        .agg(*[F.min(_at(feed)).alias(_at(feed)) for feed in FEEDS])
        .select("batch_id", F.inline(decisions))
        .dropna(subset="due_at")
    )


def _aggregate_partial_bursts(files: DataFrame) -> DataFrame:
    """Pre-aggregate each batch's files into tumbling windows of length ``PAIRING_TIMEOUT``.

    No gap within such a window is long enough to end a burst.
    """
    uploads_df = filter_batched_deliveries(files).select(
        "batch_id",
        *[F.col("modified_at").alias(name) for name in ("first_at", "last_at")],
        *[_is_feed(feed).cast("bigint").alias(f"{feed.name}_files") for feed in FEEDS],
        F.col("size_bytes").alias("total_bytes"),
    )
    return _merge_partial_bursts(uploads_df, period_start("first_at", PAIRING_TIMEOUT))


def _sessionize_bursts(pieces: DataFrame) -> DataFrame:
    """Merge a batch's partial bursts across gaps of at most ``PAIRING_TIMEOUT``.

    The number of partial bursts is bounded by the time range rather than the file count.
    """
    batch_window = Window.partitionBy("batch_id").orderBy("first_at")
    is_new_burst = (
        F.col("first_at") > F.lag("last_at").over(batch_window) + PAIRING_TIMEOUT
    )
    periods_df = _merge_partial_bursts(
        pieces, period_start("first_at", PAIRING_TIMEOUT)
    )
    periods_df = periods_df.withColumn("after_gap", is_new_burst)
    bursts_df = _merge_partial_bursts(
        periods_df, F.count_if("after_gap").over(batch_window)
    )
    return bursts_df.withColumn("due_at", F.col("last_at") + PAIRING_TIMEOUT)


def _merge_partial_bursts(pieces: DataFrame, group_key: Column) -> DataFrame:
    totals = [
        F.sum(name).alias(name)
        for name in ("orders_files", "returns_files", "total_bytes")
    ]
    return (
        pieces.withColumn("group", group_key)
        .groupBy("batch_id", "group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *totals,
        )
        .drop("group")
    )


def _is_feed(feed: Feed) -> Column:
    return F.col("feed") == feed.name


def _at(feed: Feed) -> str:
    return f"{feed.name}_at"


PAIR_DECISIONS = Report(
    "pair_decisions", ["batch_id"], first_arrivals, _compute_pair_decisions
)
UPLOAD_BURSTS = Report(
    "upload_bursts", ["batch_id"], _aggregate_partial_bursts, _sessionize_bursts
)
