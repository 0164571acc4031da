"""Join many file pairs in one Spark job, for all requested runs or a full historical backfill.

Each line is tagged with the runs that read its file, and the run id becomes part of the join
key. A million small runs then cost one shuffle, and one huge run is partitioned by order id.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS, RETURNS, Feed
from backhaul.operators.listing import get_latest_file_pair, with_requested_files
from backhaul.operators.skew import fan_out, sample_for_skew
from backhaul.operators.snapshot import (
    build_snapshot,
    with_csv_headers,
    with_snake_case_names,
)
from backhaul.operators.validation import missing_fields, split_incomplete
from backhaul.session import run_concurrently
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

REQUEST_FIELDS = ("bucket_orders", "bucket_returns", "key_orders", "key_returns")

# Status codes for accepted and incomplete requests.
ACCEPTED, BAD_REQUEST = 200, 400


def join_file_pairs(
    pairs: DataFrame, run_column: str, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Build the snapshot rows for each file pair, identified by ``run_column``.

    ``pairs`` has the files as the structs ``orders`` and ``returns``, each with a ``file_id``.
    """

    def tag_with_run(
        lines: DataFrame, feed: Feed, join_fn: Callable = fan_out
    ) -> DataFrame:
        tagged = join_fn(
            lines, pairs.select(run_column, f"{feed.name}.file_id"), "file_id"
        )
        return with_csv_headers(tagged, feed, keep=[run_column])

    tagging_tasks = [
        partial(tag_with_run, order_lines, ORDERS),
        partial(tag_with_run, return_lines, RETURNS),
    ]
    orders, returns = run_concurrently(pairs.sparkSession, tagging_tasks)
    # Sample before tagging so that hot key detection does not have to join all orders.
    sample = tag_with_run(
        sample_for_skew(order_lines), ORDERS, lambda lines, *args: lines.join(*args)
    )
    return build_snapshot(orders, returns, within=[run_column], order_sample=sample)


def backfill(
    files: DataFrame, order_lines: DataFrame, return_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Join the latest file pair of each complete batch and write to ``batch_snapshots``."""
    pairs = get_latest_file_pair(
        files.dropna(subset=["batch_id"]), by=["batch_id"]
    ).filter("both_exist")
    joined = join_file_pairs(materialize(pairs), "batch_id", order_lines, return_lines)
    return VersionedTable(files.sparkSession, output_dir, "batch_snapshots").replace(
        joined
    )


def launch_runs(
    requests: DataFrame,
    files: DataFrame,
    order_lines: DataFrame,
    return_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run every request and report its outcome: rejected, no_input, empty or written.

    Incomplete requests are written to ``rejected_requests`` and joined rows to ``run_snapshots``.
    A request that cannot run is recorded in the report and does not block the others.
    """
    spark = requests.sparkSession
    _, rejected = split_incomplete(requests, REQUEST_FIELDS)
    validated_requests = with_requested_files(requests, files).select(
        "request_id",
        missing_fields(REQUEST_FIELDS).alias("missing_fields"),
        "orders",
        "returns",
    )
    resolved_requests, _ = run_concurrently(
        spark,
        [
            lambda: materialize(validated_requests),
            lambda: VersionedTable(spark, output_dir, "rejected_requests").write(
                rejected
            ),
        ],
    )
    runnable_requests = resolved_requests.filter(_rejection_reason().isNull())
    joined = join_file_pairs(runnable_requests, "request_id", order_lines, return_lines)
    run_snapshots = VersionedTable(spark, output_dir, "run_snapshots").replace(joined)
    counts = run_snapshots.groupBy("request_id").agg(
        F.count("*").alias("joined_rows"),
        F.count("return_source").alias("matched_rows"),
    )
    is_rejected = F.col("missing_fields").isNotNull()
    outcome = (
        _rejection_reason()
        .when(F.col("joined_rows").isNull(), "empty")
        .otherwise("written")
    )
    return resolved_requests.join(counts, "request_id", "left").select(
        "request_id",
        F.when(is_rejected, BAD_REQUEST).otherwise(ACCEPTED).alias("status_code"),
        "missing_fields",
        outcome.alias("outcome"),
        F.zeroifnull("joined_rows").alias("joined_rows"),
        F.zeroifnull("matched_rows").alias("matched_rows"),
    )


def backfill_batch_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a snapshot for every historical batch from its latest file pair."""
    files = read_table(spark, data_dir, "feed_files")
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    return with_snake_case_names(
        backfill(files, *read_feeds(spark, data_dir), output_dir)
    )


def launch_requested_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the file pair of each complete request and report every request's outcome."""
    return launch_runs(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "feed_files"),
        *read_feeds(spark, data_dir),
        output_dir or new_scratch_path(spark, "launch"),
    )


def _rejection_reason() -> Column:
    """Return the reason a request cannot run, or null if it is runnable."""
    is_missing_file = F.col("orders").isNull() | F.col("returns").isNull()
    return F.when(F.col("missing_fields").isNotNull(), "rejected").when(
        is_missing_file, "no_input"
    )
