"""Approximate distinct counts and overlaps using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS, RETURNS, Feed, union_feeds
from backhaul.frames import union_all
from backhaul.functions.dates import format_year_month
from backhaul.functions.sketches import merge_salt
from backhaul.operators.lines import clean, filter_valid_order_ids
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

# 2^13 HyperLogLog buckets: at most 8 KB per sketch, with a standard error of 1.2%.
HLL_BITS = 13

# 2^17 theta entries: about 2 MB per sketch. An intersection's standard error is at most 0.3% of
# the union.
THETA_BITS = 17


def customer_sketches(order_lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per product and order month."""
    return (
        clean(order_lines, ORDERS)
        .dropna(subset=["customer_id", "product_id", "order_date"])
        .groupBy("product_id", format_year_month("order_date").alias("order_month"))
        .agg(F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"))
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per product and month, per product, per month and overall.

    A null key marks a rollup over that column. Sketches from multiple loads can be unioned
    without double-counting customers.
    """
    keys = ["product_id", "order_month"]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_customers"
    )
    grouped_df = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(estimate)
    return union_all([grouped_df, sketches.agg(estimate)])


def estimate_monthly_overlaps(
    order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Estimate distinct and shared order IDs for each pair of order and return landing months.

    Each feed is scanned once to build a theta sketch per month. Only the sketches are joined.
    """

    def build_monthly_sketches(lines: DataFrame, _: Feed) -> DataFrame:
        return (
            filter_valid_order_ids(lines)
            .withColumns(
                {"month": format_year_month("landed_at"), "lane": merge_salt()}
            )
            .groupBy("month", "lane")
            .agg(F.theta_sketch_agg("order_id", THETA_BITS).alias("ids"))
            .groupBy("month")
            .agg(F.theta_union_agg("ids", THETA_BITS).alias("ids"))
        )

    sketches = materialize(
        union_feeds(order_lines, return_lines, build_monthly_sketches)
    )
    orders, returns = (
        sketches.filter(F.col("feed") == feed.name).select(
            F.col("month").alias(f"{feed.name}_month"), F.col("ids").alias(feed.name)
        )
        for feed in (ORDERS, RETURNS)
    )
    # This cross product is bounded by the number of months, regardless of data volume.
    all_months = returns.agg(F.collect_list("returns_month")).scalar()
    pairs = orders.withColumn("months", all_months).withColumn(
        "returns_month", F.explode("months")
    )
    return pairs.join(returns, "returns_month").select(
        "orders_month",
        "returns_month",
        F.theta_sketch_estimate("orders").alias("approx_orders"),
        F.theta_sketch_estimate("returns").alias("approx_returns"),
        F.theta_sketch_estimate(F.theta_intersection("orders", "returns")).alias(
            "approx_shared"
        ),
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist customer sketches per product and month, then estimate distinct counts from them."""
    sketches = customer_sketches(read_table(spark, data_dir, ORDERS.table))
    store = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "sketches"), "customer_sketches"
    )
    return estimate_customers(store.replace(sketches))


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order ID overlap between the feeds to help size the join lookback window."""
    return estimate_monthly_overlaps(*read_feeds(spark, data_dir))
