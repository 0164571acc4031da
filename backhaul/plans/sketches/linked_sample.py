"""Join-preserving sampling of both feeds, which is less biased than taking their first rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, Feed, run_for_both_feeds, union_feeds
from backhaul.operators.lines import filter_valid_order_ids
from backhaul.operators.snapshot import with_csv_headers
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path


def sample_by_order(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of the order IDs and return all of their lines.

    Selection depends only on the seeded hash of the ID, so both feeds sample the same IDs without
    a join, and adding or reordering rows never changes whether an ID is selected.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "order_id") / 2.0**64 + 0.5
    return filter_valid_order_ids(lines).filter(normalized_hash < fraction)


def sample_linked_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Export a deterministic sample of both feeds as CSV and return the sampled line keys."""
    output_dir = output_dir or new_scratch_path(spark, "linked-sample")

    def export_sample(feed: Feed) -> DataFrame:
        lines = read_table(spark, data_dir, feed.table)
        sample = materialize(sample_by_order(lines, fraction, seed))
        store = VersionedTable(
            spark, output_dir, f"{feed.name}_sample", file_format="csv"
        )
        store.write(with_csv_headers(sample, feed))
        return sample

    return union_feeds(*run_for_both_feeds(spark, export_sample)).select(
        "feed", *LINE_KEY, "order_id"
    )
