"""End-to-end batch publishing: publish each batch once it is ready, or record its failure."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.feeds import FEEDS, ORDERS, RETURNS
from backhaul.frames import union_all
from backhaul.operators.listing import filter_batched_deliveries, get_latest_file_pair
from backhaul.operators.runs import FAILURE_SEVERITY
from backhaul.operators.skew import lookup, salted_lookup
from backhaul.operators.snapshot import TIMESTAMP_COLUMN, with_snake_case_names
from backhaul.plans.publishing.many_pairs import join_file_pairs
from backhaul.sources.tables import read_feeds, stream_table
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.batches import PAIRING_TIMEOUT, arrived_in_time, first_arrivals
from backhaul.streaming.ledger import Ledger, Report
from backhaul.streaming.runner import await_termination

_DECISION_COLUMNS = ["batch_id", "status", "decided_at"]


def start_batch_publishing(
    files: DataFrame,
    load_feeds: Callable[[], tuple[DataFrame, DataFrame]],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record every batch's outcome in ``BATCH_RECORDS``, and join each ready batch's files once.

    ``load_feeds`` returns the archived rows of both feeds. A file must be archived before it is
    listed. If a late-arriving file changes a batch's record, the batch is republished.
    """
    spark = files.sparkSession

    def publish(records: DataFrame, revision: int) -> None:
        store = _get_row_store(spark, output_dir)
        label = f"batch-{revision}"
        if not store.has(label):
            ready_df = records.filter(F.col("status") == "ready")
            joined_df = join_file_pairs(ready_df, "batch_id", *load_feeds())
            store.apply(joined_df.withColumn("revision", F.lit(revision)), label)

    return Ledger(spark, output_dir, BATCH_RECORDS).start(
        files, every=trigger_interval, on_settled=publish
    )


def read_published_batches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the joined rows of every ready batch, excluding superseded revisions."""
    records = (
        Ledger(spark, output_dir, BATCH_RECORDS)
        .settled()
        .select(*_DECISION_COLUMNS, "revision")
    )
    published_df = _get_row_store(spark, output_dir).read()
    return salted_lookup(published_df, records, ["batch_id", "revision"], "inner").drop(
        "revision"
    )


def stream_publish_ready_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each batch once both of its files have arrived, or record a timeout."""
    output_dir = output_dir or new_scratch_path(spark, "ready-batches")
    files = stream_table(spark, data_dir, "feed_files")
    await_termination(
        start_batch_publishing(files, lambda: read_feeds(spark, data_dir), output_dir)
    )
    failures = (
        Ledger(spark, output_dir, BATCH_RECORDS)
        .results()
        .filter(F.col("status") != "ready")
    )
    result_df = union_all(
        [failures.select(_DECISION_COLUMNS), read_published_batches(spark, output_dir)]
    )
    return with_snake_case_names(result_df.drop(TIMESTAMP_COLUMN))


def _get_row_store(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return IncrementalTable(spark, output_dir, "batch_rows")


def _select_listed_files(files: DataFrame) -> DataFrame:
    """Select all batched deliveries, since a late-arriving file can change which is published."""
    return filter_batched_deliveries(files).withColumn("last_at", F.col("modified_at"))


def _build_batch_records(files: DataFrame) -> DataFrame:
    """Build one record per batch: a success with both files, or a failure with the missing feed."""
    is_on_time = arrived_in_time()
    arrival_cols = [f"{feed.name}_at" for feed in FEEDS]
    first_arrival = F.least(*arrival_cols)
    late_feed = F.when(F.col("orders_at") == first_arrival, RETURNS.name).otherwise(
        ORDERS.name
    )
    decided_at = F.when(is_on_time, F.greatest(*arrival_cols)).otherwise(
        first_arrival + PAIRING_TIMEOUT
    )
    decisions = first_arrivals(files).select(
        "batch_id",
        F.when(is_on_time, "ready").otherwise("timed_out").alias("status"),
        decided_at.alias("decided_at"),
        F.when(is_on_time, "success").otherwise("failure").alias("outcome"),
        F.when(~is_on_time, FAILURE_SEVERITY).alias("severity"),
        F.when(~is_on_time, late_feed).alias("missing_feed"),
    )
    ready_df = decisions.filter(F.col("status") == "ready").select(
        "batch_id", "decided_at"
    )
    eligible_files = lookup(files, ready_df, ["batch_id"], "inner").filter(
        "modified_at <= decided_at"
    )
    pairs = get_latest_file_pair(eligible_files, by=["batch_id"]).drop("both_exist")
    return decisions.join(pairs, "batch_id", "left").withColumn(
        "due_at", F.col("decided_at")
    )


BATCH_RECORDS = Report(
    "batch_records", ["batch_id"], _select_listed_files, _build_batch_records
)
