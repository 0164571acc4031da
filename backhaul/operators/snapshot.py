"""Build the snapshot: each order row appears once per matching return, or once if it has none.

Input feeds use their CSV headers as column names. The join key and date columns are renamed; all
other columns, known or not, keep their header names in the stored snapshot.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS, RETURNS, Feed
from backhaul.functions.dates import parse_date
from backhaul.functions.text import blank_to_null
from backhaul.operators.skew import salted_left_join
from backhaul.operators.validation import require_columns, require_distinct_names

JOIN_KEY = "order_id"
TIMESTAMP_COLUMN = "processing_timestamp"

SNAPSHOT_SCHEMA = (
    "order_id string, `Customer ID` string, `Product ID` string, order_date date, "
    "order_source string, `Return Reason` string, return_date date, return_source string, "
    "processing_timestamp timestamp"
)


def with_csv_headers(
    lines: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns of archived lines, then the feed's under their CSV headers."""
    return lines.select(*keep, *feed.columns).withColumnsRenamed(dict(feed.headers))


def with_snake_case_names(snapshot: DataFrame) -> DataFrame:
    """Call ``Customer ID``, ``Product ID`` and ``Return Reason`` by their snake-case names."""
    rename_map = {
        header: name for feed in FEEDS for name, header in feed.headers.items()
    }
    return snapshot.toDF(
        *[rename_map.get(col_name, col_name) for col_name in snapshot.columns]
    )


def rename_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rename the join key and the date column, preserving column order."""
    return rows.toDF(*_normalized_column_names(rows, feed))


def tag_source(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add a column with the feed name. After the join it shows which rows matched a return."""
    return rows.withColumn(feed.source_column, F.lit(feed.name))


def normalize_feed(
    rows: DataFrame, feed: Feed, strict_dates: bool = False
) -> DataFrame:
    """Null out empty strings, rename the join key and date, parse the date and tag the source."""
    known_headers = [
        header for header in feed.headers.values() if header in rows.columns
    ]
    return (
        rows.withColumns({header: blank_to_null(header) for header in known_headers})
        .transform(rename_columns, feed)
        .withColumn(feed.date_column, parse_date(feed.date_column, strict_dates))
        .transform(tag_source, feed)
    )


def with_processing_timestamp(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the run's processing timestamp, which is the same for all rows."""
    return rows.withColumn(
        TIMESTAMP_COLUMN, F.current_timestamp() if at is None else F.lit(at)
    )


def validate_headers(
    orders: DataFrame, returns: DataFrame, within: Sequence[str] = ()
) -> None:
    """Raise on missing required columns, checking orders first, then on column name collisions."""
    require_columns(orders, ORDERS.required_headers, ORDERS.name)
    require_columns(returns, RETURNS.required_headers, RETURNS.name)
    return_cols = _normalized_column_names(returns, RETURNS)
    for key in (*within, JOIN_KEY):
        return_cols.remove(key)
    metadata_cols = [ORDERS.source_column, RETURNS.source_column, TIMESTAMP_COLUMN]
    require_distinct_names(
        _normalized_column_names(orders, ORDERS) + return_cols + metadata_cols
    )


def join_returns(
    orders: DataFrame,
    returns: DataFrame,
    within: Sequence[str] = (),
    order_sample: DataFrame | None = None,
) -> DataFrame:
    """Left-join normalized feeds on the order id, using exact string comparison.

    Nothing is deduplicated, null ids never match, and returns without an order are dropped.
    """
    return salted_left_join(
        orders, returns, [*within, JOIN_KEY], left_sample=order_sample
    )


def build_snapshot(
    orders: DataFrame,
    returns: DataFrame,
    within: Sequence[str] = (),
    at: datetime | None = None,
    strict_dates: bool = False,
    order_sample: DataFrame | None = None,
) -> DataFrame:
    """Validate, normalize, join and timestamp two feeds that use CSV headers as column names.

    Args:
        within: Additional join keys present in both feeds, such as a batch id. These allow any
            number of file pairs to be joined independently in one shuffle.
        at: The processing timestamp; defaults to the query execution time.
        strict_dates: Fail on an unparseable date instead of storing null.
        order_sample: A precomputed sample of ``orders`` for hot key detection.
    """
    validate_headers(orders, returns, within)
    orders = normalize_feed(orders, ORDERS, strict_dates)
    returns = normalize_feed(returns, RETURNS, strict_dates)
    sample = None if order_sample is None else normalize_feed(order_sample, ORDERS)
    return with_processing_timestamp(join_returns(orders, returns, within, sample), at)


def build_snapshot_from_lines(
    order_lines: DataFrame, return_lines: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Run ``build_snapshot`` on archived lines."""
    orders = with_csv_headers(order_lines, ORDERS, within)
    return build_snapshot(
        orders, with_csv_headers(return_lines, RETURNS, within), within
    )


def _normalized_column_names(rows: DataFrame, feed: Feed) -> list[str]:
    rename_map = {feed.headers[name]: name for name in (JOIN_KEY, feed.date_column)}
    return [rename_map.get(header, header) for header in rows.columns]
