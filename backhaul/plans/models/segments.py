"""Customer segmentation by order count and return rate."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.clustering import fit_clusters
from backhaul.operators.lines import orders_with_outcome
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize

# Refit if the segments leave more than this fraction of the variance unexplained.
_ACCEPTABLE_LOSS = 0.22


def cluster_customers(
    order_lines: DataFrame, return_lines: DataFrame, k: int = 5
) -> DataFrame:
    """Cluster customers by their standardized log order count and return rate.

    Segments are numbered by ascending return rate. Customers with identical counts are collapsed
    into one weighted point, so k-means iterates over far fewer rows than there are customers.
    """
    customers = materialize(
        orders_with_outcome(order_lines, return_lines)
        .dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            (F.count_if("returned") / F.count("*")).alias("return_share"),
        )
    )
    raw_features = [F.ln("n_orders"), F.col("return_share")]
    n_customers, *feature_stats = customers.agg(
        F.count("*"),
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in raw_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(raw_features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*scaled_features))
    points = customers.groupBy("n_orders", "return_share").count()
    points = points.sortWithinPartitions(*points.columns)
    points = materialize(points).withColumn("features", features)
    total_sum_of_squares = n_customers * len(scaled_features)
    model = fit_clusters(
        points, k, 5, _ACCEPTABLE_LOSS * total_sum_of_squares, weight="count"
    )

    centers = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][::-1].tolist()
    )
    segment = F.array_position(F.lit(sorted_clusters), F.col("cluster")).cast("int") - 1
    predictions = model.transform(customers.withColumn("features", features))
    return predictions.select(*customers.columns, segment.alias("segment"))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count and return rate."""
    return cluster_customers(*read_feeds(spark, data_dir))
