"""Select the latest or top N rows, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.text import column


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    group to ``n`` rows before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group."""
    return top_per_group(df, keys, [column(name).desc() for name in order_by], 1).drop(
        "place"
    )


def latest(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values, or no rows for empty input."""
    return df.orderBy(*[column(name).desc() for name in order_by]).limit(1)


def take_sorted_rows(df: DataFrame, n: int) -> DataFrame:
    """Deterministically return the first ``n`` rows, ascending by all columns with nulls last."""
    return df.orderBy(*[column(name).asc_nulls_last() for name in df.columns]).limit(n)
