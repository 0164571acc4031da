"""Customer-level return metrics. Shared accounts such as GUEST can cause heavy data skew.

Window functions therefore run over a few rows per customer and day, never over all their orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backhaul.frames import union_all
from backhaul.operators.lines import orders_with_outcome
from backhaul.operators.ranking import top_per_group
from backhaul.operators.skew import lookup, salted_lookup
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize


def compute_return_lift(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Compute each customer's ratio of actual to expected returns, using product return rates."""
    # Orders with a null product ID are grouped under a single rate.
    orders = materialize(
        orders_with_outcome(order_lines, return_lines)
        .select("customer_id", "product_id", "order_date", "returned")
        .fillna({"product_id": ""})
    )
    product_rates = orders.groupBy("product_id").agg(
        F.avg(F.col("returned").cast("int")).alias("rate")
    )
    return (
        salted_lookup(
            orders.dropna(subset=["customer_id"]), product_rates, ["product_id"]
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("returned").alias("n_returned"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("rate").alias("expected_returns"),
        )
        .withColumn("return_lift", F.try_divide("n_returned", "expected_returns"))
    )


def build_order_histories(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Build point-in-time customer history for each order, using only events before its date."""
    keys = ["customer_id", "order_date"]
    orders = materialize(
        orders_with_outcome(order_lines, return_lines)
        .select("order_id", *keys, "first_return_date")
        .dropna(subset=keys)
    )
    # A return only counts once both the return date and the order date have passed.
    effective_return_date = F.when(
        F.col("first_return_date").isNotNull(),
        F.greatest("order_date", "first_return_date"),
    )
    event_date_cols = [
        F.col("order_date").alias("order"),
        effective_return_date.alias("return"),
    ]
    daily_counts = (
        orders.unpivot(["customer_id"], event_date_cols, "event", "day")
        .dropna(subset=["day"])
        .groupBy("customer_id", F.col("day").alias("order_date"))
        .agg(
            F.count_if(F.col("event") == "order").alias("orders"),
            F.count_if(F.col("event") == "return").alias("returns"),
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_order_date = F.max(F.when(F.col("orders") > 0, F.col("order_date"))).over(
        prior_window
    )
    history = daily_counts.select(
        *keys,
        F.zeroifnull(F.sum("orders").over(prior_window)).alias("prior_orders"),
        F.zeroifnull(F.sum("returns").over(prior_window)).alias("prior_returns"),
        F.datediff("order_date", previous_order_date).alias("days_since_previous"),
    )
    return lookup(orders.select("order_id", *keys), history, keys)


def find_reorders(
    order_lines: DataFrame, return_lines: DataFrame, within_days: int = 30
) -> DataFrame:
    """For each returned order, find the first reorder within ``within_days`` after the return.

    A reorder is a different order for the same customer and product.
    """
    keys = ["customer_id", "product_id"]
    orders = materialize(
        orders_with_outcome(order_lines, return_lines)
        .select(
            "order_id",
            *keys,
            "order_date",
            F.col("first_return_date").alias("return_date"),
        )
        .dropna(subset=keys)
    )
    returned_orders = orders.select("order_id", *keys, "return_date").dropna()

    # Keep two candidates, because a misdated order can follow its own return and match itself.
    dated_orders = orders.dropna(subset=["order_date"])
    daily_candidates = top_per_group(
        dated_orders, [*keys, "order_date"], ["order_id"], 2
    )
    daily_candidates = daily_candidates.withColumn(
        "offer", F.struct("order_date", "order_id")
    )
    timeline = union_all(
        [
            daily_candidates.select(*keys, _day("order_date"), "offer"),
            returned_orders.select(
                *keys, _day("return_date"), "return_date"
            ).distinct(),
        ]
    )
    reorder_window = (
        Window.partitionBy(*keys).orderBy("day").rangeBetween(1, within_days)
    )
    candidates = timeline.select(
        *keys,
        "return_date",
        F.slice(F.sort_array(F.collect_list("offer").over(reorder_window)), 1, 2).alias(
            "offers"
        ),
    )
    other_orders = F.filter(
        "offers", lambda candidate: candidate["order_id"] != F.col("order_id")
    )
    return (
        lookup(returned_orders, candidates, [*keys, "return_date"])
        .withColumn("next", F.get(other_orders, 0))
        .select(
            *returned_orders.columns,
            F.col("next.order_id").alias("next_order_id"),
            F.datediff("next.order_date", "return_date").alias("days_to_reorder"),
        )
    )


def customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual and expected returns per customer to help identify serial returners."""
    return compute_return_lift(*read_feeds(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer's prior orders, prior returns and days since last order, per order."""
    return build_order_histories(*read_feeds(spark, data_dir))


def reorder_after_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reorders within 30 days of a return to distinguish exchanges from lost sales."""
    return find_reorders(*read_feeds(spark, data_dir))


def _day(col_name: str) -> Column:
    return F.unix_date(col_name).alias("day")
