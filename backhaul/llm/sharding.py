"""Size-balanced sharding using histogram sort (Kalé and Krishnan, ICPP 1993).

Range boundaries come from exact histograms rather than sampling. Each pass sums the bytes between
candidate boundaries (probes) over a narrow projection of the keys, and the next pass subdivides
only the bins that are still too coarse. Full rows are shuffled once, after all boundaries are known.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.text import column
from backhaul.session import get_shuffle_partitions
from backhaul.sources.workspace import materialize

_PROBES_PER_SPLITTER = 32


class Splitter(NamedTuple):
    """A range boundary between 128-bit sort keys, and the number of rows below it."""

    key: int
    rows_below: int


def shard_by_bytes(
    df: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tiebreaker: Column,
    tolerance: float = 0.004,
) -> DataFrame:
    """Range-partition rows into ``n_shards`` of similar total ``size``; add ``shard`` and ``slot``.

    Rows are ordered by the integers ``key`` and ``tiebreaker``, and ``slot`` is the zero-based
    position within a shard. A shard's size deviates from the mean by at most ``tolerance`` times
    the mean, or by the largest row size if that is greater. Rows with the same ``key`` share a
    shard unless that would violate this bound. Rows that also have the same ``tiebreaker`` always
    share a shard, and count as one row in the bound.

    Null keys and tiebreakers sort first, and a null size is treated as 0. All input rows and
    columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Empty
    input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    # Sort each shard as several ranges to keep full parallelism with only a few large shards.
    ranges_per_shard = math.ceil(2 * get_shuffle_partitions(df.sparkSession) / n_shards)
    sort_key = F.concat(_to_sortable_hex(key), _to_sortable_hex(tiebreaker)).alias(
        "key"
    )
    sizes_df = materialize(
        df.select(sort_key, F.coalesce(size, F.lit(0)).alias("size"))
    )
    splitters = find_splitters(
        sizes_df, n_shards * ranges_per_shard, min(tolerance * ranges_per_shard, 1)
    )

    data_cols = [
        column(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    rows_below = _array_literal([0, *(s.rows_below for s in splitters)]).cast(
        "array<long>"
    )
    shard = F.floor(F.col("range") / ranges_per_shard).cast("int")
    range_offset = rows_below[F.col("range")] - rows_below[shard * ranges_per_shard]
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return (
        df.select(F.struct(*data_cols).alias("row"), sort_key)
        .withColumn("range", _range_partition_id([s.key for s in splitters]))
        .select(
            "row.*", shard.alias("shard"), (range_offset + index_in_range).alias("slot")
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, each file sorted by slot, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, n_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find the ``key`` boundaries that split rows into ``n_ranges`` of similar total ``size``.

    Each pass collects at most one row per probe, so driver memory depends only on ``n_ranges``.
    """
    probes = _subdivide(0, 2**128 - 1, n_ranges)
    while bins := _compute_histogram(sizes_df, probes):
        min_keys, max_keys = (
            [int(row[bound], 16) for row in bins] for bound in ("low", "high")
        )
        rows_below = [0, *accumulate(row.rows for row in bins)]
        bytes_below = [0, *accumulate(row.bytes for row in bins)]
        edges = [*min_keys, max_keys[-1] + 1]
        max_error = tolerance * bytes_below[-1] / n_ranges / 2
        max_error_in_key = max(max_error, max(row.largest for row in bins) / 2)

        splitters = []
        probes = set()
        bins_to_refine = Counter()
        for range_id in range(1, n_ranges):
            target = bytes_below[-1] * range_id / n_ranges
            i = min(bisect_right(bytes_below, target), len(bins)) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target), edge) for edge in (i, i + 1)
            )
            splitters.append(Splitter(edges[edge], rows_below[edge]))
            probes |= {edges[i], edges[i + 1]}
            single_key = min_keys[i] >> 64 == max_keys[i] >> 64
            if min_keys[i] < max_keys[i] and error > (
                max_error_in_key if single_key else max_error
            ):
                bins_to_refine[i] += 1
        if not bins_to_refine:
            return splitters
        for i, n_splitters in bins_to_refine.items():
            probes |= _subdivide(min_keys[i], max_keys[i], n_splitters)
    return []


def _compute_histogram(sizes_df: DataFrame, probes: set[int]) -> list:
    """Collect the non-empty bins between probes in key order, with their min and max keys."""
    histogram_df = sizes_df.groupBy(
        _range_partition_id(sorted(probes)).alias("cell")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(histogram_df.collect())


def _subdivide(low: int, high: int, n_splitters: int) -> set[int]:
    steps = _PROBES_PER_SPLITTER * n_splitters
    return {low + (high + 1 - low) * step // steps for step in range(steps + 1)}


def _range_partition_id(boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below the ``key`` column, using binary search."""
    boundary_array = _array_literal(
        [f"{key:032X}" for key in boundaries if key < 2**128]
    )
    strides = [2**bit for bit in reversed(range(len(boundaries).bit_length() or 1))]

    def search_step(position: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, position + stride - 1) <= F.col("key")
        return F.when(can_advance, position + stride).otherwise(position)

    return F.aggregate(F.lit(strides), F.lit(0), search_step)


def _to_sortable_hex(number: Column) -> Column:
    """Encode a signed integer as 16 hex digits, preserving sort order."""
    unsigned = F.coalesce(number.cast("long").bitwiseXOR(F.lit(-(2**63))), F.lit(0))
    return F.lpad(F.hex(unsigned), 16, "0")


def _array_literal(values: Sequence) -> Column:
    """Build a constant string array that is a single literal in the plan, regardless of length."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "")
