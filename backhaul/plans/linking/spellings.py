"""Cluster the spelling variants of each return reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import RETURNS
from backhaul.functions.text import fold_spelling
from backhaul.operators.components import with_component_aggregates
from backhaul.operators.one_edit import find_one_edit_edges
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize


def cluster_spellings(return_lines: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one reachable through a chain of single edits.

    Case and whitespace are normalized first. Reasons of any length are included.
    """
    spellings = materialize(
        return_lines.groupBy("return_reason")
        .count()
        .groupBy(fold_spelling("return_reason").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("id", F.monotonically_increasing_id())
        .dropna()
    )
    return with_component_aggregates(
        spellings,
        "id",
        find_one_edit_edges(spellings, "id", "spelling"),
        F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling")).alias(
            "canonical_reason"
        ),
        F.sum("n_rows").alias("cluster_rows"),
    ).select("spelling", "canonical_reason", "n_rows", "cluster_rows")


def reason_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the variants of each return reason to its most common spelling."""
    return cluster_spellings(read_table(spark, data_dir, RETURNS.table))
