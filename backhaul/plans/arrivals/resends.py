"""Detect resent files: exact duplicates and corrected re-uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS, Feed, union_feeds
from backhaul.functions.fingerprints import multiset_fingerprint
from backhaul.functions.text import blank_to_null
from backhaul.operators.lines import filter_valid_order_ids
from backhaul.operators.listing import ARRIVAL_ORDER, filter_batched_deliveries
from backhaul.operators.sequences import apply_with_hot_key_slicing, with_window_columns
from backhaul.operators.skew import fan_out, lookup
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.workspace import materialize


def find_duplicate_files(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return files with the same lines, in any order, as an earlier file of the same feed."""

    def fingerprint_files(lines: DataFrame, feed: Feed) -> DataFrame:
        fields = [F.coalesce(name, F.lit("")) for name in feed.columns]
        return lines.groupBy("file_id").agg(
            multiset_fingerprint(*fields).alias("content"),
            F.min("landed_at").alias("landed_at"),
        )

    files = materialize(union_feeds(order_lines, return_lines, fingerprint_files))
    originals = files.groupBy("feed", "content").agg(
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("original_file_id")
    )
    return (
        lookup(files, originals, ["feed", "content"], "inner")
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("feed", "file_id", "original_file_id", "content.n_rows")
    )


def find_reuploads(files: DataFrame) -> DataFrame:
    """Return each delivery after the first per batch and feed, with its ``previous_file_id``."""
    keys = ["batch_id", "feed"]

    def with_previous_file_id(df: DataFrame, sliced: bool) -> DataFrame:
        lag_cols = {"previous_file_id": F.col("file_id")}
        return with_window_columns(
            df, keys, ARRIVAL_ORDER, previous=lag_cols, sliced=sliced
        )

    deliveries = apply_with_hot_key_slicing(
        filter_batched_deliveries(files).select(*keys, *ARRIVAL_ORDER),
        keys,
        with_previous_file_id,
    )
    return deliveries.select("file_id", "batch_id", "previous_file_id").dropna()


def compare_reuploads(files: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Count the orders that each re-upload added, dropped, changed or left unchanged.

    If an order appears more than once in a file, its last line is used.
    """
    reuploads = materialize(find_reuploads(files.filter(F.col("feed") == ORDERS.name)))
    files_to_compare = reuploads.select(
        F.col("file_id").alias("reupload"),
        F.explode(F.array("file_id", "previous_file_id")).alias("file_id"),
    )
    values = F.struct(
        *[blank_to_null(name).alias(name) for name in ORDERS.value_columns]
    )
    line = F.struct("line_no", values.alias("values"))
    is_new = F.col("file_id") == F.col("reupload")
    order_versions = (
        fan_out(filter_valid_order_ids(order_lines), files_to_compare, "file_id")
        .groupBy("reupload", "order_id")
        .agg(
            F.max(F.when(is_new, line))["values"].alias("new"),
            F.max(F.when(~is_new, line))["values"].alias("old"),
        )
    )
    new, old = F.col("new"), F.col("old")
    counts = order_versions.groupBy(F.col("reupload").alias("file_id")).agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(new.isNull()).alias("n_dropped"),
        F.count_if(new != old).alias("n_changed"),
        F.count_if(new == old).alias("n_same"),
    )
    return reuploads.join(counts, "file_id", "left").fillna(0, counts.columns[1:])


def identical_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file's content, so their runs can be skipped."""
    return find_duplicate_files(*read_feeds(spark, data_dir))


def reupload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each re-uploaded orders file differs from the file it replaces."""
    files = read_table(spark, data_dir, "feed_files")
    return compare_reuploads(files, read_table(spark, data_dir, ORDERS.table))
