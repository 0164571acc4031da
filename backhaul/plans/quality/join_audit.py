"""Audit which rows the join retains, duplicates and drops, using row counts per order id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, ORDERS, RETURNS, union_feeds
from backhaul.functions.text import blank_to_null, loose_id
from backhaul.operators.lines import clean, filter_valid_order_ids
from backhaul.operators.skew import lookup, salted_lookup
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.workspace import materialize


def compute_join_counts(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return one summary row with each feed's missing-id, unmatched and matched row counts."""
    order_ids = _union_order_ids(order_lines, return_lines)
    counts_per_id = order_ids.groupBy("order_id").agg(*_count_rows_per_feed())
    n_orders = F.col("n_orders")
    n_returns = F.col("n_returns")
    is_null_id = F.col("order_id").isNull()
    is_matched = ~is_null_id & (n_orders > 0) & (n_returns > 0)
    is_unmatched = ~is_null_id & ~is_matched
    metrics = {
        "order_rows": n_orders,
        "return_rows": n_returns,
        "snapshot_rows": F.when(is_matched, n_orders * n_returns).otherwise(n_orders),
        "matched_rows": F.when(is_matched, n_orders * n_returns),
        "orders_no_id": F.when(is_null_id, n_orders),
        "orders_unmatched": F.when(is_unmatched, n_orders),
        "orders_matched": F.when(is_matched, n_orders),
        "returns_no_id": F.when(is_null_id, n_returns),
        "returns_unmatched": F.when(is_unmatched, n_returns),
        "returns_matched": F.when(is_matched, n_returns),
    }
    return counts_per_id.agg(
        *[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    )


def find_unmatched_returns(
    order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Find return lines with no matching order and label the cause: no_id, misspelt, unknown_order.

    An id counts as misspelt if it matches an order id ignoring padding, case and leading zeros.
    """
    order_ids = filter_valid_order_ids(order_lines).select("order_id")
    returns = return_lines.select(
        *LINE_KEY, blank_to_null("order_id").alias("order_id")
    )
    orphans = salted_lookup(returns, order_ids.distinct(), ["order_id"], "left_anti")
    orphans = materialize(orphans.withColumn("loose_id", loose_id("order_id")))
    candidates = (
        order_ids.withColumn("loose_id", loose_id("order_id"))
        .transform(
            lookup, orphans.select("loose_id").distinct(), ["loose_id"], "left_semi"
        )
        .groupBy("loose_id")
        .agg(
            F.count_distinct("order_id").alias("n_candidates"),
            F.min("order_id").alias("suggested_order_id"),
        )
    )
    cause = (
        F.when(F.col("order_id").isNull(), "no_id")
        .when(F.col("n_candidates") > 0, "misspelt")
        .otherwise("unknown_order")
    )
    return lookup(orphans, candidates, ["loose_id"]).select(
        *LINE_KEY,
        "order_id",
        cause.alias("cause"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
        "suggested_order_id",
    )


def count_pairing_losses(
    files: DataFrame, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Count each batch's returns whose order is in the same batch, in another, or missing."""
    batches = files.select("file_id", "batch_id").dropna()
    counts_per_batch_and_id = (
        salted_lookup(
            _union_order_ids(order_lines, return_lines), batches, ["file_id"], "inner"
        )
        .groupBy("batch_id", "order_id")
        .agg(*_count_rows_per_feed())
        .filter(F.col("n_returns") > 0)
    )
    known_order_ids = (
        filter_valid_order_ids(order_lines)
        .select("order_id", F.lit(True).alias("known"))
        .distinct()
    )
    is_known = F.col("known").isNotNull()
    in_batch = F.col("n_orders") > 0

    def count_returns_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_returns")).otherwise(0))

    return (
        lookup(counts_per_batch_and_id, known_order_ids, ["order_id"])
        .groupBy("batch_id")
        .agg(
            F.sum("n_returns").alias("n_returns"),
            count_returns_if(is_known & in_batch).alias("n_same_batch"),
            count_returns_if(is_known & ~in_batch).alias("n_elsewhere"),
            count_returns_if(~is_known).alias("n_nowhere"),
        )
    )


def repeated_ids(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Find duplicate order ids and count their files, distinct variants and snapshot rows."""
    by_file = ["order_id", "file_id"]
    by_variant = ["order_id", *ORDERS.value_columns]
    is_file_group = F.col("file_id").isNotNull()
    duplicates = (
        filter_valid_order_ids(order_lines)
        .fillna("", ORDERS.value_columns)
        .groupingSets([by_file, by_variant], *by_file, *ORDERS.value_columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(F.when(is_file_group, F.col("count"))).alias("order_rows"),
            F.count_if(is_file_group).alias("n_files"),
            F.count_if(~is_file_group).alias("n_variants"),
        )
        .filter(F.col("order_rows") > 1)
    )
    return_counts = (
        filter_valid_order_ids(return_lines)
        .groupBy("order_id")
        .agg(F.count("*").alias("return_rows"))
    )
    return (
        duplicates.join(return_counts, "order_id", "left")
        .fillna({"return_rows": 0})
        .withColumn(
            "snapshot_rows", F.col("order_rows") * F.greatest("return_rows", F.lit(1))
        )
    )


def reconcile_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the join's input row counts: retained, duplicated, unmatched or dropped."""
    return compute_join_counts(*read_feeds(spark, data_dir))


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns that the join drops, with a suggested order id for each misspelt id."""
    return find_unmatched_returns(*read_feeds(spark, data_dir))


def returns_lost_to_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the returns that a single-batch run misses because their orders are in another."""
    return count_pairing_losses(
        read_table(spark, data_dir, "feed_files"), *read_feeds(spark, data_dir)
    )


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids and report whether their rows have conflicting values."""
    return repeated_ids(*read_feeds(spark, data_dir))


def _union_order_ids(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    return union_feeds(order_lines, return_lines, clean).select(
        "feed", "file_id", "order_id"
    )


def _count_rows_per_feed() -> list[Column]:
    return [
        F.count_if(F.col("feed") == ORDERS.name).alias("n_orders"),
        F.count_if(F.col("feed") == RETURNS.name).alias("n_returns"),
    ]
