"""Order and return feed definitions: CSV headers, required columns and archive tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.session import run_concurrently


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a CSV feed.

    Attributes:
        name: Feed name, also used as the file name prefix.
        table: Archive table for the data lines of landed files.
        headers: Mapping of known column names to CSV headers, in file order.
        date_column: Column containing the order or return date.
        source_column: Snapshot column that marks rows this feed contributed to.
        optional: Known columns that a file may omit.
    """

    name: str
    table: str
    headers: Mapping[str, str]
    date_column: str
    source_column: str
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def value_columns(self) -> list[str]:
        """All columns except ``order_id``."""
        return [column for column in self.headers if column != "order_id"]

    @property
    def required_columns(self) -> list[str]:
        return [column for column in self.headers if column not in self.optional]

    @property
    def required_headers(self) -> list[str]:
        return [self.headers[column] for column in self.required_columns]


ORDERS = Feed(
    name="orders",
    table="order_feed",
    headers={
        "order_id": "Order ID",
        "customer_id": "Customer ID",
        "product_id": "Product ID",
        "order_date": "Order Date",
    },
    date_column="order_date",
    source_column="order_source",
    optional=("product_id",),
)

RETURNS = Feed(
    name="returns",
    table="return_feed",
    headers={
        "order_id": "Order ID",
        "return_reason": "Return Reason",
        "return_date": "Return Date",
    },
    date_column="return_date",
    source_column="return_source",
)

FEEDS = (ORDERS, RETURNS)

# Unique key of an archived line, and the sort order in which later lines supersede earlier ones.
LINE_KEY = ("file_id", "line_no")
LANDING_ORDER = ("landed_at", "file_id", "line_no")


def run_for_both_feeds[T](spark: SparkSession, action: Callable[[Feed], T]) -> list[T]:
    """Run ``action`` concurrently for the orders and returns feeds."""
    return run_concurrently(spark, [partial(action, feed) for feed in FEEDS])


def union_feeds(
    orders: DataFrame,
    returns: DataFrame,
    transform: Callable[[DataFrame, Feed], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Apply ``transform`` to each feed and union the results with a leading ``feed`` column."""
    tagged_orders, tagged_returns = (
        transform(df, feed).select(F.lit(feed.name).alias("feed"), "*")
        for df, feed in ((orders, ORDERS), (returns, RETURNS))
    )
    return tagged_orders.unionByName(tagged_returns, allowMissingColumns=True)
