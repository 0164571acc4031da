"""Bin-pack document pieces into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for two unpacked pieces if that leaves less unused capacity.

Pieces of equal length are interchangeable, so the algorithm only needs a length histogram. It
yields packing patterns, such as "3000 + 700 + 396, 52,000 times", whose number depends on the
capacity rather than the corpus size. Spark numbers the pieces of each length and joins them to
their placements, which packs the whole corpus as tightly as a single sequential run would.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.functions.text import column
from backhaul.session import get_shuffle_partitions
from backhaul.sources.workspace import materialize

_PLACEMENT_SCHEMA = "length long, first long, stop long, first_sequence long, each long, first_offset long"


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Pieces of equal length, including duplicate
    rows, each get a distinct position, ordered by a hash of their columns. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Both are null for a piece
    whose length is null or out of range. Empty input returns no rows.
    """
    passthrough_cols = [
        column(name)
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    hash_cols = [
        column(name) for name, data_type in pieces_df.dtypes if "map<" not in data_type
    ]
    hashed_df = pieces_df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.col("length").cast("long"),
        F.xxhash64(*hash_cols).alias("draw"),
    )
    # Salt the key to spread a skewed length, such as that of full-size pieces, across all tasks.
    salt = F.pmod("draw", get_shuffle_partitions(pieces_df.sparkSession))
    salted_df = materialize(hashed_df.withColumn("lane", salt))
    bucket_counts_df = materialize(
        salted_df.filter(F.col("length").between(1, capacity))
        .groupBy("length", "lane")
        .count()
    )
    counts = dict(bucket_counts_df.groupBy("length").sum("count").collect())
    placements_df = create_literal_df(
        pieces_df.sparkSession, _iter_placements(counts, capacity), _PLACEMENT_SCHEMA
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    indexed_df = (
        salted_df.withColumn("in_lane", index_in_bucket)
        .join(
            bucket_counts_df.select("length", "lane", bucket_offset.alias("earlier")),
            ["length", "lane"],
            "left",
        )
        .select("row", "length", (F.col("earlier") + F.col("in_lane")).alias("number"))
    )
    join_condition = (indexed_df["length"] == placements_df["length"]) & F.col(
        "number"
    ).between(F.col("first"), F.col("stop") - 1)
    index_in_sequence = (F.col("number") - F.col("first")) % F.col("each")
    return indexed_df.join(F.broadcast(placements_df), join_condition, "left").select(
        "row.*",
        F.expr("first_sequence + (number - first) div each").alias("sequence_id"),
        (F.col("first_offset") + index_in_sequence * placements_df["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, sequence count) pairs that pack every piece in the length histogram."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        pattern = _swap_shortest(
            _fill_greedily(remaining, capacity), remaining, capacity
        )
        n_sequences = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
        yield pattern, n_sequences


def _fill_greedily(remaining: np.ndarray, free_space: int) -> Counter:
    pattern = Counter()
    lengths = np.flatnonzero(remaining)
    index = len(lengths)
    while index := bisect_right(lengths, free_space, hi=index):
        index -= 1
        length = int(lengths[index])
        pattern[length] = min(int(remaining[length]), free_space // length)
        free_space -= length * pattern[length]
    return pattern


def _swap_shortest(pattern: Counter, remaining: np.ndarray, capacity: int) -> Counter:
    """Replace the shortest piece with the best-fitting pair if that leaves less unused capacity."""
    shortest = min(pattern)
    free_space = capacity - sum(pattern.elements()) + shortest
    base_pattern = pattern - Counter([shortest])
    if not base_pattern or free_space == shortest:
        return pattern
    available = remaining.copy()
    available[list(base_pattern)] -= list(base_pattern.values())
    lengths = np.repeat(np.arange(free_space), np.minimum(available[:free_space], 2))
    pair_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    pair_sums = np.where(
        pair_indices > np.arange(len(lengths)), lengths + lengths[pair_indices], 0
    )
    if pair_sums.max(initial=0) <= shortest:
        return pattern
    # Break ties in favor of the most balanced pair, which saves short pieces for later gaps.
    best_index = np.flatnonzero(pair_sums == pair_sums.max())[-1]
    return base_pattern + Counter(
        lengths[[best_index, pair_indices[best_index]]].tolist()
    )


def _iter_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows that map each length's piece indices in ``[first, stop)`` to their positions."""
    placed_counts, first_sequence_id = Counter(), 0
    for pattern, n_sequences in best_two_fit(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_index = placed_counts[length]
            placed_counts[length] += count * n_sequences
            yield length, first_index, placed_counts[
                length
            ], first_sequence_id, count, offset
            offset += length * count
        first_sequence_id += n_sequences
