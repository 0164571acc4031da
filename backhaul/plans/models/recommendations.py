"""Recommend products that a customer is likely to order and not return.

Customers are clustered by the products they kept, using a mixture of multinomials. Each is
recommended the top products of their cluster that they have not ordered yet. There is no
customer-product or product-product cross join, so the cost is linear in the number of orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.operators.lines import orders_with_outcome
from backhaul.operators.ranking import top_per_group
from backhaul.operators.sequences import with_window_columns
from backhaul.operators.skew import salted_lookup
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize

NUM_CLUSTERS = 12
NUM_ITERATIONS = 2

# Smoothing weight of overall popularity in each cluster's product distribution.
_POPULARITY_WEIGHT = 0.2

_RECOMMENDATION_SCHEMA = "customer_id string, place int, product_id string"


def recommend(
    orders: DataFrame, n: int = 5, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Recommend up to ``n`` products, best first, to each customer who kept at least one order.

    A product is eligible if any customer kept it and this customer has not ordered it.
    """
    purchases = materialize(
        orders.groupBy("customer_id", "product_id").agg(
            F.max(~F.col("returned")).alias("kept")
        )
    )
    kept_purchases = purchases.filter("kept").drop("kept")
    popular_products = (
        kept_purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
    )
    seeds = [row.product_id for row in popular_products.take(n_clusters)]
    if not seeds:
        return create_literal_df(orders.sparkSession, [], _RECOMMENDATION_SCHEMA)

    # Initialize each cluster with the buyers of one best seller.
    assignments = (
        kept_purchases.filter(F.col("product_id").isin(seeds))
        .groupBy("customer_id")
        .agg(
            F.max(F.array_position(F.lit(seeds), F.col("product_id")) - 1).alias(
                "taste"
            )
        )
    )
    for _ in range(NUM_ITERATIONS):
        assignments = _assign_clusters(
            kept_purchases,
            _compute_cluster_neg_log_probs(kept_purchases, assignments, len(seeds)),
            len(seeds),
        )

    neg_log_probs = _compute_cluster_neg_log_probs(
        kept_purchases, assignments, len(seeds)
    ).select("product_id", F.posexplode("surprise").alias("taste", "surprise"))
    product_ranks = with_window_columns(
        neg_log_probs, ["taste"], ["surprise", "product_id"], running={"rank": F.lit(1)}
    )
    return _select_top_unpurchased(
        assignments, materialize(product_ranks.drop("surprise")), purchases, n
    )


def recommend_kept_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five products per customer, training on the orders dated before ``cutoff``."""
    orders = orders_with_outcome(*read_feeds(spark, data_dir))
    training_orders = orders.filter(F.col("order_date") < cutoff)
    return recommend(training_orders.dropna(subset=["customer_id", "product_id"]))


def _compute_cluster_neg_log_probs(
    kept_purchases: DataFrame, assignments: DataFrame, n_clusters: int
) -> DataFrame:
    """Return each product's negative log probability per cluster as the ``surprise`` array."""
    buyer_counts = [
        F.count_if(F.col("taste") == cluster).alias(f"in_{cluster}")
        for cluster in range(n_clusters)
    ]
    counts = materialize(
        salted_lookup(kept_purchases, assignments, ["customer_id"])
        .groupBy("product_id")
        .agg(F.count("*").alias("overall"), *buyer_counts)
    )
    totals = counts.groupBy().sum().first()
    overall_share, *cluster_shares = (
        F.col(name) / (total or 1) for name, total in zip(counts.columns[1:], totals)
    )
    neg_log_probs = [
        -F.ln(_POPULARITY_WEIGHT * overall_share + (1 - _POPULARITY_WEIGHT) * share)
        for share in cluster_shares
    ]
    return counts.select("product_id", F.array(*neg_log_probs).alias("surprise"))


def _assign_clusters(
    kept_purchases: DataFrame, neg_log_probs: DataFrame, n_clusters: int
) -> DataFrame:
    """Assign each customer to the cluster that maximizes the likelihood of their kept products."""
    totals = F.array(
        *[F.sum(F.col("surprise")[cluster]) for cluster in range(n_clusters)]
    )
    best_cluster = F.array_position(totals, F.array_min(totals)).cast("int") - 1
    scored_purchases = salted_lookup(kept_purchases, neg_log_probs, ["product_id"])
    return materialize(
        scored_purchases.groupBy("customer_id").agg(best_cluster.alias("taste"))
    )


def _select_top_unpurchased(
    assignments: DataFrame, product_ranks: DataFrame, purchases: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` products in each customer's cluster that they have not ordered.

    Each is within ``n`` ranks after the top of the list or after a purchased product. Only those
    ranks are candidates, and the result is exact even if a customer has ordered nearly everything.
    """
    customer_keys = ["customer_id", "taste"]
    clustered_purchases = materialize(
        salted_lookup(purchases, assignments, ["customer_id"], "inner")
    )
    ranked_purchases = salted_lookup(
        clustered_purchases, product_ranks, ["taste", "product_id"], "inner"
    )
    purchased_ranks = materialize(ranked_purchases.select(*customer_keys, "rank"))
    search_depths = purchased_ranks.groupBy("customer_id").agg(
        (F.count("*") + n).alias("depth")
    )
    ranks_within_depth = salted_lookup(
        purchased_ranks, search_depths, ["customer_id"]
    ).filter("rank < depth")
    start_ranks = ranks_within_depth.drop("depth").unionByName(
        assignments.withColumn("rank", F.lit(0))
    )
    candidate_ranks = (
        start_ranks.withColumn(
            "rank", F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + n))
        )
        .distinct()
        .join(purchased_ranks, [*customer_keys, "rank"], "left_anti")
    )
    top_ranks = materialize(
        top_per_group(candidate_ranks, ["customer_id"], ["rank"], n)
    )
    recommendations = salted_lookup(
        top_ranks, product_ranks, ["taste", "rank"], "inner"
    )
    return recommendations.select("customer_id", "place", "product_id")
