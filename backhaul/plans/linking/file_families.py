"""Detect near-duplicate order files from their content alone."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS
from backhaul.functions.text import blank_to_null
from backhaul.operators.components import with_component_aggregates
from backhaul.operators.set_overlap import find_overlap_edges
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize

MIN_OVERLAP = Fraction(4, 5)


def group_file_families(
    order_lines: DataFrame, min_overlap: Fraction = MIN_OVERLAP
) -> DataFrame:
    """Return one row per file, with its family and whether it is the newest in that family.

    Two files are linked if the Jaccard similarity of their order ids is at least ``min_overlap``.
    """
    file_order_ids = materialize(
        order_lines.groupBy("file_id", blank_to_null("order_id").alias("item")).agg(
            F.max("landed_at").alias("landed_at")
        )
    )
    files = file_order_ids.groupBy("file_id").agg(
        F.count("item").alias("n_ids"), F.max("landed_at").alias("landed_at")
    )
    set_members = file_order_ids.select(
        F.col("file_id").alias("set_id"), "item"
    ).dropna()
    return with_component_aggregates(
        files,
        "file_id",
        find_overlap_edges(set_members, min_overlap),
        F.min("file_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("newest"),
    ).select(
        "file_id",
        "n_ids",
        "family_id",
        "family_size",
        (F.col("file_id") == F.col("newest")).alias("is_newest"),
    )


def overlapping_upload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order files that share most of their order ids, and flag the newest in each group."""
    return group_file_families(read_table(spark, data_dir, ORDERS.table))
