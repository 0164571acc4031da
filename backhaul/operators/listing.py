"""Select files from a landing bucket listing that has the ``feed_files`` schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS, RETURNS
from backhaul.operators.ranking import latest_per_group
from backhaul.operators.skew import lookup

# Arrival times have one-second precision, so break ties by object key and then file id.
ARRIVAL_ORDER = ("modified_at", "object_key", "file_id")
OBJECT_KEY = ("bucket_name", "object_key")


def filter_deliveries(files: DataFrame) -> DataFrame:
    """Return valid deliveries: non-empty objects whose key starts with their bucket's feed name."""
    has_feed_prefix = F.lit(False)
    for feed in FEEDS:
        has_feed_prefix |= (F.col("feed") == feed.name) & F.col(
            "object_key"
        ).startswith(feed.name)
    return files.filter(has_feed_prefix & (F.col("size_bytes") > 0))


def filter_batched_deliveries(files: DataFrame) -> DataFrame:
    """Return deliveries that have a batch id."""
    return filter_deliveries(files).filter(F.col("batch_id").isNotNull())


def get_latest_objects(files: DataFrame) -> DataFrame:
    """Deduplicate by bucket and key, keeping the latest version of overwritten objects."""
    return latest_per_group(files, OBJECT_KEY, ARRIVAL_ORDER)


def with_requested_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``orders`` and ``returns`` structs with each requested file's id and modification time.

    A struct is null unless the requested bucket and key match a non-empty object of that feed.
    """
    for feed in FEEDS:
        join_keys = [f"bucket_{feed.name}", f"key_{feed.name}"]
        feed_files = files.filter(
            (F.col("feed") == feed.name) & (F.col("size_bytes") > 0)
        )
        objects = get_latest_objects(feed_files).select(
            *OBJECT_KEY, F.struct("file_id", "modified_at")
        )
        requests = lookup(requests, objects.toDF(*join_keys, feed.name), join_keys)
    return requests


def get_latest_file_pair(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest delivery of each feed in the struct columns ``orders`` and ``returns``.

    The result has one row per ``by`` group, or exactly one if ``by`` is empty. ``both_exist`` is
    true when both structs are non-null. This is a single aggregation, so it also works on a stream.
    """
    file = F.struct(*ARRIVAL_ORDER, "bucket_name")
    latest = [
        F.max(F.when(F.col("feed") == feed.name, file)).alias(feed.name)
        for feed in FEEDS
    ]
    both_exist = F.col(ORDERS.name).isNotNull() & F.col(RETURNS.name).isNotNull()
    return (
        filter_deliveries(files)
        .groupBy(*by)
        .agg(*latest)
        .withColumn("both_exist", both_exist)
    )
