"""Helpers for sketch aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt key for a two-stage merge, so no single task merges every partial sketch."""
    return F.spark_partition_id() % MERGE_SALT_BUCKETS
