"""Lag, lead and running aggregates over window partitions that may be too large for one task.

A window sends all rows of a key to one task. Here a large window partition is range-partitioned
into slices, each slice is scanned independently, and a one-row summary per slice propagates the
results across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.text import quoted
from backhaul.operators.skew import HOT_KEY_ROWS, find_hot_keys, sample_for_skew
from backhaul.sources.workspace import materialize


class _ScanSpec(NamedTuple):
    previous: Mapping[str, Column]
    following: Mapping[str, Column]
    running: Mapping[str, Column]
    highest: Mapping[str, Column]


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
    sliced: bool = True,
) -> DataFrame:
    """Add lag, lead, running sum and running maximum columns, computed per key.

    Args:
        keys: Non-null columns to partition by; empty for a single global window.
        order_by: Columns to sort each window partition by, ascending.
        previous: Maps each new column to an expression whose nearest preceding non-null value
            it takes.
        following: Like ``previous``, for the nearest following non-null value.
        running: Maps each new column to a non-null expression to sum up to and including the
            current row. Summing ``lit(1)`` gives row numbers.
        highest: Maps each new column to an expression whose running maximum it takes.
        sliced: Pass False to use a plain window when every partition is known to be small.
    """
    spec = _ScanSpec(previous or {}, following or {}, running or {}, highest or {})
    df = df.withColumns({name: expr for exprs in spec for name, expr in exprs.items()})
    if not sliced:
        return _apply_window_functions(df, keys, order_by, spec)

    # Range bounds come from a sample, so materialize the slices before reading them twice.
    partitioned = df.repartitionByRange(*keys, *order_by)
    slices = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    partials = _apply_window_functions(slices, slice_keys, order_by, spec)
    carryover = _compute_slice_carryover(slices, keys, order_by, spec)

    lag_lead_cols = (*spec.previous, *spec.following)
    final_cols = {name: F.coalesce(name, f"_carried.{name}") for name in lag_lead_cols}
    final_cols |= {
        name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in spec.running
    }
    final_cols |= {name: F.greatest(name, f"_carried.{name}") for name in spec.highest}
    return (
        partials.join(carryover, slice_keys)
        .withColumns(final_cols)
        .drop("_slice", "_carried")
    )


def apply_with_hot_key_slicing(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform(df, sliced)`` so that only hot keys incur the slicing overhead."""
    hot_keys = find_hot_keys(keys, sample_for_skew(df, hot_rows), hot_rows=hot_rows)
    if hot_keys is None:
        return transform(df, False)
    unskewed = df.join(F.broadcast(hot_keys), list(keys), "left_anti")
    skewed = df.join(F.broadcast(hot_keys), list(keys), "left_semi")
    return transform(unskewed, False).unionByName(transform(skewed, True))


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before its ``time``.

    The match is added as the struct column ``name``, null if there is none. Among history rows
    with equal times, the one with the greatest ``ties`` values is used. Both inputs are unioned
    into one timeline and scanned once, which avoids generating candidate pairs.
    """
    tie_cols = {f"_tie_{tie}": F.col(tie) for tie in ties}
    history_rows = history.withColumns(
        {
            "_answer": F.struct(*history.columns),
            "_is_question": F.lit(False),
            **tie_cols,
        }
    ).select(*keys, time, "_is_question", *tie_cols, "_answer")
    probe_rows = df.select(
        *keys,
        time,
        F.lit(True).alias("_is_question"),
        F.struct(*df.columns).alias("_row"),
    )
    timeline = history_rows.unionByName(probe_rows, allowMissingColumns=True)
    order_by = [time, "_is_question", *tie_cols, "_row"]
    filled = with_window_columns(
        timeline, keys, order_by, previous={name: F.col("_answer")}
    )
    return filled.filter("_is_question").select("_row.*", name)


def _apply_window_functions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Apply the window functions in SQL, since PySpark's ``lag`` and ``lead`` cannot skip nulls."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    window = f"{partition_clause} ORDER BY {', '.join(map(quoted, order_by))}"
    templates = (
        (spec.previous, "lag({}) IGNORE NULLS OVER ({})"),
        (spec.following, "lead({}) IGNORE NULLS OVER ({})"),
        (spec.running, "sum({}) OVER ({} ROWS UNBOUNDED PRECEDING)"),
        (spec.highest, "max({}) OVER ({} ROWS UNBOUNDED PRECEDING)"),
    )
    return df.withColumns(
        {
            name: F.expr(sql.format(quoted(name), window))
            for cols, sql in templates
            for name in cols
        }
    )


def _compute_slice_carryover(
    slices: DataFrame, keys: Sequence[str], order_by: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Compute the values carried over from earlier and later slices, per key and slice."""

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*order_by))

    summaries = slices.groupBy(*keys, "_slice").agg(
        *[
            F.max_by(name, sort_key_if_not_null(name)).alias(name)
            for name in spec.previous
        ],
        *[
            F.min_by(name, sort_key_if_not_null(name)).alias(name)
            for name in spec.following
        ],
        *[F.sum(name).alias(name) for name in spec.running],
        *[F.max(name).alias(name) for name in spec.highest],
    )
    key_window = Window.partitionBy(*keys)
    before = key_window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    after = key_window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = F.struct(
        *[
            F.last(name, ignorenulls=True).over(before).alias(name)
            for name in spec.previous
        ],
        *[
            F.last(name, ignorenulls=True).over(after).alias(name)
            for name in spec.following
        ],
        *[F.sum(name).over(before).alias(name) for name in spec.running],
        *[F.max(name).over(before).alias(name) for name in spec.highest],
    )
    return summaries.select(*keys, "_slice", carryover.alias("_carried"))
