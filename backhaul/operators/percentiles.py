"""Exact percentiles from histograms, for values with a bounded range such as day counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with ``n_at``, ``n_up_to`` and ``n_total``.

    Counts are partially aggregated before the shuffle, so the window processes only a group's
    distinct values, regardless of its row count. ``weight`` is an optional frequency per row.
    """
    counts = df.groupBy(*keys, value_col).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("n_at")
    )
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_up_to": F.sum("n_at").over(running_window),
            "n_total": F.sum("n_at").over(full_window),
        }
    )


def nearest_rank(value_col: str, percent: Column | int) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(n * percent / 100)``."""
    return F.min(
        F.when(F.col("n_up_to") * 100 >= F.col("n_total") * percent, F.col(value_col))
    )
