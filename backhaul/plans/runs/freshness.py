"""Data freshness checks. A run can succeed and still leave the snapshot stale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS
from backhaul.functions.dates import seconds_between
from backhaul.operators.listing import filter_deliveries, with_requested_files
from backhaul.operators.runs import get_successful_requests
from backhaul.operators.sequences import as_of_join, with_window_columns
from backhaul.operators.skew import lookup
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize

_RUN_TABLES = ("run_requests", "run_polls", "feed_files")


def find_empty_successful_runs(
    requests: DataFrame, polls: DataFrame, files: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Find successful requests with an empty orders file, and the run whose output stayed live."""
    location_cols = ["bucket_orders", "key_orders"]
    non_empty_files = (
        files.join(order_lines.select("file_id").distinct(), "file_id")
        .select("bucket_name", "object_key", F.lit(True))
        .toDF(*location_cols, "wrote")
        .distinct()
    )
    runs = requests.join(get_successful_requests(polls), "request_id")
    runs = materialize(
        lookup(runs, non_empty_files, location_cols).select(
            "request_id", "finished_at", "wrote"
        )
    )
    return as_of_join(
        runs.filter(F.col("wrote").isNull()),
        runs.filter("wrote"),
        keys=[],
        time="finished_at",
        name="live",
        ties=["request_id"],
    ).select(
        "request_id",
        "finished_at",
        F.col("live.request_id").alias("live_request_id"),
        F.col("live.finished_at").alias("live_finished_at"),
    )


def find_stale_publishes(
    requests: DataFrame, polls: DataFrame, files: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Find runs that overwrote the snapshot with one built from an older feed file.

    Returns one row per stale run and feed. ``stale_until`` is when a later run first published the
    feed's newest file so far, or a newer one; runs that are also stale do not end the period. Only
    successful runs count, and only if both files had landed by the time the run finished and the
    orders file is non-empty.
    """
    sort_cols = ["finished_at", "request_id"]
    runs = materialize(
        with_requested_files(
            requests.join(get_successful_requests(polls), "request_id"), files
        )
        .select(*sort_cols, *[feed.name for feed in FEEDS])
        .filter(F.col("orders.modified_at") <= F.col("finished_at"))
        .filter(F.col("returns.modified_at") <= F.col("finished_at"))
        .withColumn("file_id", F.col("orders.file_id"))
        .transform(
            lookup, order_lines.select("file_id").distinct(), ["file_id"], "left_semi"
        )
    )
    input_files = runs.unpivot(
        sort_cols, [feed.name for feed in FEEDS], "feed", "input"
    )
    history = with_window_columns(
        input_files.select("feed", *sort_cols, "input.*"),
        ["feed"],
        sort_cols,
        previous={"replaced": F.struct("request_id", "file_id", "modified_at")},
        highest={"newest_so_far": F.col("modified_at")},
    )
    caught_up_at = F.when(
        F.col("modified_at") == F.col("newest_so_far"), F.col("finished_at")
    )
    regression_seconds = seconds_between("modified_at", F.col("replaced.modified_at"))
    return (
        with_window_columns(
            materialize(history),
            ["feed"],
            sort_cols,
            following={"stale_until": caught_up_at},
        )
        .filter(regression_seconds > 0)
        .select(
            "request_id",
            "feed",
            "file_id",
            "finished_at",
            F.col("replaced.request_id").alias("replaced_request_id"),
            F.col("replaced.file_id").alias("replaced_file_id"),
            regression_seconds.cast("double").alias("setback_seconds"),
            "stale_until",
        )
    )


def compute_publish_latency(
    requests: DataFrame, polls: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each delivered file's request counts and the latency to its first successful run.

    Runs that finished before the file landed cannot have read it and do not count as successes.
    """
    succeeded_at = F.when(
        F.col("finished_at") >= F.col("modified_at"), F.col("finished_at")
    )
    request_stats = (
        with_requested_files(
            requests.join(get_successful_requests(polls), "request_id", "left"), files
        )
        .select("finished_at", F.inline(F.array(*[feed.name for feed in FEEDS])))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count(succeeded_at).alias("n_succeeded"),
            F.min(succeeded_at).alias("processed_at"),
        )
    )
    return (
        filter_deliveries(files)
        .select("file_id", "feed", "modified_at")
        .join(request_stats, "file_id", "left")
        .fillna(0, ["n_requests", "n_succeeded"])
        .withColumn(
            "delay_seconds",
            seconds_between("modified_at", "processed_at").cast("double"),
        )
    )


def silent_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that succeeded without writing, and the earlier run whose snapshot stayed live."""
    table_names = (*_RUN_TABLES, ORDERS.table)
    return find_empty_successful_runs(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overwrote the snapshot with older data, such as slow runs or replays."""
    table_names = (*_RUN_TABLES, ORDERS.table)
    return find_stale_publishes(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each file's arrival to the first successful run that used it."""
    return compute_publish_latency(
        *[read_table(spark, data_dir, name) for name in _RUN_TABLES]
    )
