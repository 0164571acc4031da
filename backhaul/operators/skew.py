"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition, provided that both inputs come
directly from a shuffle; ``lookup`` ensures this. However, AQE cannot split the right side of a left
join, and it measures compressed input bytes, so it misses join fan-out and underestimates duplicate
rows. The ``salted_...`` joins therefore detect and salt hot keys explicitly.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.functions.text import column
from backhaul.session import get_shuffle_partitions

# Minimum row count at which a key is worth splitting.
HOT_KEY_ROWS = 20_000

_SAMPLES_PER_HOT_KEY = 20

# A key is hot above this fraction of an average partition. Its salt buckets are much smaller,
# because they are hashed to partitions and it takes many small buckets to fill those evenly.
_HOT_KEY_LOAD_FRACTION = 0.5
_SALTS_PER_PARTITION = 16


def sample_rate(hot_rows: int = HOT_KEY_ROWS) -> float:
    """Return the sampling fraction needed to detect keys with ``hot_rows`` rows."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)


def sample_for_skew(rows: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Draw the sample that ``find_hot_keys`` uses to estimate skew."""
    return rows.sample(sample_rate(hot_rows), seed=1)


def find_hot_keys(
    keys: Sequence[str],
    left: DataFrame,
    right: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    right_rate: float | None = None,
) -> DataFrame | None:
    """Return the keys that would overload a shuffle partition, or None if there are none.

    The inputs are samples from ``sample_for_skew``. A key's load is its row count on both sides
    plus its joined row count. ``_lanes`` is the number of salt buckets to spread it over, and
    ``_split_left`` is whether its left side is the larger one. The estimates only affect how work
    is distributed, never the results. ``right_rate`` is the sampling fraction of ``right``, if it
    differs from the default.

    The result has at most one row per salt bucket in the whole shuffle, so it is safe to broadcast.
    Any key ranked below that limit carries too little of the load to cause skew.
    """
    spark = left.sparkSession
    keys = list(keys)
    rate = sample_rate(hot_rows)
    sample = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is not None:
        sample = sample.union(right.select(*keys, F.lit(False)).dropna(subset=keys))

    # Subtract one sampled row so that the many small keys sampled by chance are not counted.
    n_left, n_right = (
        F.greatest(F.count_if(side) - 1, F.lit(0)) / fraction
        for side, fraction in (
            (F.col("_is_left"), rate),
            (~F.col("_is_left"), right_rate or rate),
        )
    )
    loads = sample.groupingSets([keys, []], *keys).agg(
        F.grouping_id().alias("_is_total"),
        (n_left + n_right).alias("_rows"),
        (n_left + n_right + n_left * n_right).alias("_load"),
        (n_left >= n_right).alias("_split_left"),
    )
    ranked = loads.filter(F.col("_load") > hot_rows).orderBy(
        F.desc("_is_total"), F.desc("_load")
    )
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    top_loads = ranked.take(max_salts + 1)
    if not top_loads:
        return None

    load_per_salt = top_loads[0]["_rows"] / max_salts
    hot_keys = [
        (*key, math.ceil(min(load / load_per_salt, max_salts, n_rows)), split_left)
        for *key, _, n_rows, load, split_left in top_loads[1:]
        if load > _HOT_KEY_LOAD_FRACTION * _SALTS_PER_PARTITION * load_per_salt
    ]
    schema = (
        sample.select(*keys).schema.add("_lanes", "long").add("_split_left", "boolean")
    )
    return create_literal_df(spark, hot_keys, schema) if hot_keys else None


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    left_sample: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, "left")`` for inputs that may both be heavily skewed.

    For each hot key, including the null key, the larger side is salted and the smaller side is
    replicated to every salt. Without hot keys the plan is a plain join. Detection scans the keys
    of both sides; pass ``left_sample`` to use it instead of ``sample_for_skew(left)``.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    left_sample = (
        sample_for_skew(left, hot_rows) if left_sample is None else left_sample
    )
    hot_keys = find_hot_keys(
        keys, left_sample, sample_for_skew(right, hot_rows), hot_rows
    )
    if hot_keys is None:
        return left.join(right, keys, "left")

    split_left = F.col("_split_left")
    left = _with_salt(left, hot_keys, keys, dealt=split_left)
    right = _with_salt(right, hot_keys, keys, dealt=~split_left).drop("_split_left")
    # A key salted on the right always has a match, so drop left replicas that hit an empty bucket.
    return (
        left.join(right.withColumn("_found", F.lit(True)), [*keys, "_lane"], "left")
        .filter(F.coalesce("_found", split_left, F.lit(True)))
        .drop("_lane", "_split_left", "_found")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Compute ``left.join(right, keys)``, salting the keys returned by ``find_hot_keys``."""
    keys = list(keys)
    split_left = F.col("_split_left")
    if hot_keys is None:
        return left.join(right, keys)
    left = _with_salt(left, hot_keys, keys, dealt=split_left).drop("_split_left")
    right = _with_salt(right, hot_keys, keys, dealt=~split_left).drop("_split_left")
    return left.join(right, [*keys, "_lane"]).drop("_lane")


def fan_out(
    rows: DataFrame, uses: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Join materialized rows to each use of their key, e.g. a file's lines to the runs reading it.

    ``uses`` is counted in full: a few dozen rows cause heavy fan-out, but a sample would miss them.
    """
    hot_keys = find_hot_keys(
        [key], sample_for_skew(rows, hot_rows), uses, hot_rows, right_rate=1.0
    )
    return salted_join(rows, uses, [key], hot_keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row, or a bounded few, per key.

    Such a table usually comes from an aggregation on the same keys. A plain join would reuse its
    partitioning, which prevents AQE from splitting a hot key's rows. Spark partitions a null-safe
    join by different expressions, which forces a separate shuffle on both sides.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` with hot keys salted. Meant for materialized rows, which are cheap to sample.

    If ``rows`` is not materialized, pass a materialized ``source`` with the same keys.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(
        keys, sample_for_skew(source or rows, hot_rows), hot_rows=hot_rows
    )
    if hot_keys is None:
        return lookup(rows, table, keys, how)
    rows = _with_salt(rows, hot_keys, keys, dealt=F.col("_split_left")).drop(
        "_split_left"
    )
    table = _with_salt(table, hot_keys, keys, dealt=F.lit(False)).drop("_split_left")
    return lookup(rows, table, [*keys, "_lane"], how).drop("_lane")


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], dealt: Column
) -> DataFrame:
    """Add the salt column ``_lane``, which is 0 for keys that are not hot.

    A hot key's row gets a single salt if ``dealt`` is true, and is otherwise replicated per salt.
    """
    # The partition id distinguishes duplicate rows and, unlike rand(), is stable on task retry.
    hashable_cols = [
        column(name) for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "_lanes")
    all_salts = F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1)
    return (
        lookup(rows, F.broadcast(hot_keys), keys, match_nulls=True)
        .withColumn("_lane", F.when(dealt, F.array(row_salt)).otherwise(all_salts))
        .withColumn("_lane", F.explode("_lane"))
        .drop("_lanes")
    )
