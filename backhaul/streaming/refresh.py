"""Event-driven refresh: rebuild the snapshot when a file arrives in either feed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.feeds import FEEDS, Feed
from backhaul.operators.listing import get_latest_file_pair
from backhaul.operators.snapshot import with_csv_headers, with_snake_case_names
from backhaul.plans.publishing.snapshot import (
    publish_snapshot,
    read_snapshot,
    register_snapshot,
    get_snapshot_store,
    cast_extra_columns,
)
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName
from backhaul.sources.formats import read_csv
from backhaul.sources.landing import stream_landing, upload_path
from backhaul.sources.tables import read_table, stream_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.runner import await_termination, for_each_batch

log = logging.getLogger(__name__)


def start_refresh(
    files: DataFrame,
    read_file: Callable[[Feed, Row], DataFrame],
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the snapshot as the join of the latest orders file and the latest returns file.

    That pair is the only state, so an older file that arrives late has no effect. Each snapshot
    version is labelled with its pair, so a pair is not published twice. ``read_file`` returns the
    rows of a listed file, with the CSV headers as column names.
    """
    spark = files.sparkSession
    store = get_snapshot_store(spark, output_dir)

    def refresh(latest_pair_df: DataFrame, _: int) -> None:
        (pair,) = latest_pair_df.collect()
        if not pair.both_exist:
            log.warning("One feed has no file yet; the snapshot stays as it is")
            return
        if not _is_published(store, pair):
            orders, returns = (read_file(feed, pair[feed.name]) for feed in FEEDS)
            publish_snapshot(
                orders, returns, output_dir, table, label=_build_version_label(pair)
            )
        elif table:
            # The previous run may have stopped between writing the data and registering the table.
            register_snapshot(spark, output_dir, table)

    return for_each_batch(
        get_latest_file_pair(files),
        refresh,
        output_dir,
        "refresh",
        trigger_interval,
        "complete",
    )


def start_landing_refresh(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``start_refresh`` on the CSV files that arrive in a landing zone."""

    def read_landing_file(feed: Feed, file: Row) -> DataFrame:
        df = read_csv(spark, upload_path(landing_dir, feed, file.object_key))
        return cast_extra_columns(df, feed)

    return start_refresh(
        stream_landing(spark, landing_dir),
        read_landing_file,
        output_dir,
        table,
        trigger_interval,
    )


def stream_refresh_on_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the file listing, refresh from each latest pair, and return the final snapshot.

    If the latest pair has no orders, the previous snapshot is retained and no rows are returned.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh")

    def read_archived_file(feed: Feed, file: Row) -> DataFrame:
        feed_df = read_table(spark, data_dir, feed.table)
        return with_csv_headers(feed_df.filter(F.col("file_id") == file.file_id), feed)

    await_termination(
        start_refresh(
            stream_table(spark, data_dir, "feed_files"), read_archived_file, output_dir
        )
    )
    snapshot = with_snake_case_names(read_snapshot(spark, output_dir, missing_ok=True))
    latest_pair = get_latest_file_pair(
        read_table(spark, data_dir, "feed_files")
    ).first()
    is_current = _is_published(get_snapshot_store(spark, output_dir), latest_pair)
    return snapshot if is_current else snapshot.limit(0)


def _build_version_label(pair: Row) -> str:
    return f"files-{pair.orders.file_id}-{pair.returns.file_id}"


def _is_published(store: VersionedTable, pair: Row) -> bool:
    return (
        pair.both_exist
        and store.exists()
        and store.current().label == _build_version_label(pair)
    )
