"""Scheduled job: find each feed's latest file, publish their join and record the outcome."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from backhaul.errors import MissingFeedError
from backhaul.feeds import FEEDS, ORDERS, RETURNS, Feed
from backhaul.frames import create_literal_df
from backhaul.operators.listing import get_latest_file_pair
from backhaul.operators.ranking import latest
from backhaul.plans.publishing.snapshot import publish_csv_feeds
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName
from backhaul.sources.landing import list_landing, upload_path
from backhaul.sources.versioned import IncrementalTable, Version

RUN_RECORD_SCHEMA = (
    "finished_at timestamp, outcome string, both_exist boolean, "
    "bucket_orders string, key_orders string, bucket_returns string, key_returns string, "
    "snapshot_path string, error_text string"
)


def run_log(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the run log table, which has one record per run.

    A successful run with a null ``snapshot_path`` had nothing to write.
    """
    return IncrementalTable(spark, output_dir, "run_log", max_parts=None)


def read_last_run(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the record of the most recent run."""
    return latest(run_log(spark, output_dir).read(), ["finished_at"])


def publish_newest(
    files: DataFrame,
    resolve_path: Callable[[Feed, Row], str],
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
) -> Version | None:
    """Publish the join of the latest orders file and the latest returns file, regardless of age.

    ``files`` is a listing of any size; only the latest entry per feed is collected.
    ``resolve_path`` builds a file's CSV path from its ``bucket_name``, ``object_key`` and
    ``file_id``. The run fails if a feed has no files and succeeds if the result is empty. Both
    cases leave the existing snapshot unchanged.
    """
    spark = files.sparkSession
    log_table = run_log(spark, output_dir)
    pair = get_latest_file_pair(files).first()
    try:
        if not pair.both_exist:
            missing_feeds = " or ".join(
                feed.name for feed in FEEDS if pair[feed.name] is None
            )
            raise MissingFeedError(f"No {missing_feeds} file has landed")
        paths = resolve_path(ORDERS, pair.orders), resolve_path(RETURNS, pair.returns)
        version = publish_csv_feeds(spark, *paths, output_dir, table)
    except Exception as error:
        _write_run_record(log_table, pair, "failure", None, str(error))
        raise
    _write_run_record(
        log_table, pair, "success", version.path if version else None, None
    )
    return version


def publish_newest_landed(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
) -> Version | None:
    """List the files in the landing zone and run ``publish_newest`` on them."""

    def resolve_path(feed: Feed, file: Row) -> str:
        return upload_path(landing_dir, feed, file.object_key)

    return publish_newest(
        list_landing(spark, landing_dir), resolve_path, output_dir, table
    )


def _write_run_record(
    log_table: IncrementalTable,
    pair: Row,
    outcome: str,
    path: str | None,
    error: str | None,
) -> None:
    buckets_and_keys = [
        pair[feed.name][field] if pair.both_exist else None
        for feed in FEEDS
        for field in ("bucket_name", "object_key")
    ]
    record = (
        datetime.now(UTC),
        outcome,
        pair.both_exist,
        *buckets_and_keys,
        path,
        error,
    )
    log_table.apply(create_literal_df(log_table.spark, [record], RUN_RECORD_SCHEMA))
