"""Main job: join an orders feed to a returns feed and replace the snapshot."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backhaul.errors import NoDataError
from backhaul.feeds import ORDERS, RETURNS, Feed
from backhaul.frames import create_literal_df
from backhaul.operators.skew import sample_rate
from backhaul.operators.snapshot import (
    SNAPSHOT_SCHEMA,
    build_snapshot,
    validate_headers,
    with_csv_headers,
)
from backhaul.operators.validation import require_columns
from backhaul.session import run_concurrently
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName, register_table
from backhaul.sources.formats import (
    infer_types,
    read_csv,
    read_csv_with_sample,
    read_header,
)
from backhaul.sources.versioned import Version, VersionedTable

log = logging.getLogger(__name__)


def get_snapshot_store(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table that stores the snapshot under ``output_dir``."""
    return VersionedTable(spark, output_dir, "joined_data")


def read_snapshot(
    spark: SparkSession, output_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read the full published snapshot.

    If none exists, raise ``NoDataError``, or return an empty DataFrame when ``missing_ok`` is set.
    """
    try:
        return get_snapshot_store(spark, output_dir).read()
    except NoDataError as error:
        if not missing_ok:
            raise
        log.warning("%s", error)
        return create_literal_df(spark, [], SNAPSHOT_SCHEMA)


def register_snapshot(
    spark: SparkSession, output_dir: str, table: TableName = SNAPSHOT_TABLE
) -> None:
    """Register the current snapshot as ``table``, retrying if a concurrent run replaces it."""
    store = get_snapshot_store(spark, output_dir)
    registered_version = None
    while registered_version != (current_version := store.current()):
        register_table(spark, table, current_version.path)
        registered_version = current_version


def cast_extra_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the extra columns of a feed read as strings to their inferred types.

    Known columns remain strings, so ``007`` and ``7`` are different ids. Type inference requires
    a scan, so the header is validated first.
    """
    require_columns(df, feed.required_headers, feed.name)
    return infer_types(df, keep_text=feed.headers.values())


def publish_snapshot(
    orders: DataFrame,
    returns: DataFrame,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
    *,
    label: str = "full",
    **options,
) -> Version | None:
    """Join two feeds that use their CSV column names and publish the result as the snapshot.

    Rows are written to a new directory before ``table`` is pointed at it. Readers never see a
    partial snapshot, and neither reruns nor concurrent runs add duplicates. Returns the version
    written, or None if the result is empty, in which case the existing snapshot is unchanged.
    ``options`` are passed to ``build_snapshot``.
    """
    spark = orders.sparkSession
    snapshot = build_snapshot(orders, returns, **options)
    # A left join is empty exactly when its left side is, so check that without running the join.
    if orders.isEmpty():
        log.warning(
            "There are no orders; the snapshot in %s stays as it is", output_dir
        )
        return None
    version = get_snapshot_store(spark, output_dir).write(snapshot, label)
    if table:
        register_snapshot(spark, output_dir, table)
    log.info("Published %s", version.path)
    return version


def publish_csv_feeds(
    spark: SparkSession,
    orders_path: str,
    returns_path: str,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
    *,
    strict_dates: bool = False,
) -> Version | None:
    """Publish the snapshot from two CSV files or directories. Errors are logged and re-raised."""
    log.info("Joining orders from %s to returns from %s", orders_path, returns_path)
    try:
        header_tasks = [
            partial(read_header, spark, path) for path in (orders_path, returns_path)
        ]
        validate_headers(*run_concurrently(spark, header_tasks))
        (orders, sample), returns = run_concurrently(
            spark,
            [
                lambda: read_csv_with_sample(spark, orders_path, sample_rate()),
                lambda: read_csv(spark, returns_path),
            ],
        )
        orders, returns = cast_extra_columns(orders, ORDERS), cast_extra_columns(
            returns, RETURNS
        )
        return publish_snapshot(
            orders,
            returns,
            output_dir,
            table,
            strict_dates=strict_dates,
            order_sample=sample,
        )
    except Exception:
        log.exception("Joining %s to %s failed", orders_path, returns_path)
        raise


def publish_lines(
    order_lines: DataFrame,
    return_lines: DataFrame,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
) -> Version | None:
    """Publish the snapshot from archived lines."""
    orders = with_csv_headers(order_lines, ORDERS)
    returns = with_csv_headers(return_lines, RETURNS)
    return publish_snapshot(orders, returns, output_dir, table)
