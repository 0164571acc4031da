"""Benchmark decontamination using a prefix-filtered set join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles. A document containing the window must contain
all of them, so with shingles ordered by corpus frequency, the prefix is just the rarest one. That
shingle is the only join key between documents and windows. A candidate match must fit the whole
window within the document bounds, and is then verified word by word.

Full texts are never shuffled. A bounded-size bitmap filter lets each task emit only candidate
positions and their context words, so the benchmark itself can be any size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.llm.arrays import to_list_array, row_offsets, positions_in_rows
from backhaul.llm.selection import KeyFilter
from backhaul.llm.texts import (
    Words,
    annotate,
    hash_spans,
    hash_words,
    is_letter_or_digit,
    shingle_spans,
    split_batches,
    split_words,
    sanitized_text,
)
from backhaul.operators.skew import lookup
from backhaul.sources.workspace import materialize

SHINGLE_WORDS = 3

_FILTER_BITS_PER_SHINGLE = 1024
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Find each document's overlap with the benchmark items.

    ``docs`` has columns (doc_id, text) and ``benchmark`` has (item_id, text). Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_size``
    consecutive words of an item, or the entire item if it is shorter. The result has ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any matching window), ``spans`` (those words as
    0-based, half-open ranges from ``start`` to ``stop``) and the sorted ``item_ids``.

    Null or empty texts have no words, in either input. Texts are never truncated. Duplicate
    documents and those with a null ID each get their own row. Duplicate items count once; an item
    with a null ID is matched but not listed. Other columns are ignored, and with an empty benchmark
    every document is clean.
    """
    windows = materialize(_build_windows(benchmark, window_size))
    prefix_index = materialize(_build_prefix_index(windows, docs))
    probed_docs = materialize(
        _probe(docs, _ShingleFilter.of(prefix_index), window_size).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    hits = F.col("hit")
    span_starts = F.filter(hits, lambda pos, i: ~F.get(hits, i - 1).eqNullSafe(pos - 1))
    span_ends = F.filter(hits, lambda pos, i: ~F.get(hits, i + 1).eqNullSafe(pos + 1))
    return (
        probed_docs.join(_find_matches(probed_docs, prefix_index), "row", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit", "item_ids")}
        )
        .select(
            "doc_id",
            "n_words",
            F.size(hits).cast("long").alias("n_hit"),
            F.zip_with(span_starts, span_ends, _make_span).alias("spans"),
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows whose own text contains a benchmark window, leaving other rows unchanged."""
    doc_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    overlaps = find_contamination(
        docs.select(doc_key.alias("doc_id"), "text"), benchmark, window_size
    )
    contaminated = KeyFilter(
        overlaps.filter(F.col("n_hit") > 0).select("doc_id").distinct()
    )
    candidates = contaminated.suspects(docs, doc_key)
    false_positives = candidates.join(
        contaminated.keys, doc_key == contaminated.keys["key"], "left_anti"
    )
    return contaminated.others(docs, doc_key).union(false_positives)


class _ShingleFilter(NamedTuple):
    """Single-hash Bloom filter that rejects most shingles absent from a given table."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        n_shingles, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(
            _FILTER_BITS_PER_SHINGLE << n_shingles.bit_length(), _MAX_FILTER_BITS
        )
        cells = (
            shingles.select(F.pmod("shingle", n_bits).cast("int").alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits, widths)

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of candidate shingles, sorted by position."""
        word_hashes = hash_words(words.values)
        doc_ends = row_offsets(words.counts)[1:]
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            hashes = hash_spans(word_hashes, np.arange(len(word_hashes)), width).view(
                np.int64
            )
            cells = self.bits[(hashes >> 6) & (len(self.bits) - 1)]
            positions = np.flatnonzero((cells >> (hashes & 63)) & 1)
            positions = positions[
                positions + width
                <= doc_ends[np.searchsorted(doc_ends, positions, "right")]
            ]
            candidates.append(np.stack([positions, hashes[positions]]))
        positions, hashes = np.hstack(candidates)
        sort_order = np.argsort(positions)
        return positions[sort_order], hashes[sort_order]


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), is_letter_or_digit)


def _build_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct windows with ``words``, ``item_ids``, ``shingles`` and shingle ``width``."""
    width = min(SHINGLE_WORDS, window_size)

    def extract_shingles(texts: pa.Array) -> list:
        words = _tokenize(texts)
        starts, widths, n_shingles = shingle_spans(words.counts, width)
        hashes = hash_spans(hash_words(words.values), starts, widths).view(np.int64)
        return [
            to_list_array(words.values, words.counts),
            to_list_array(hashes, n_shingles),
        ]

    last_start = F.greatest(F.size("words") - window_size + 1, F.lit(1))
    return (
        annotate(
            benchmark,
            extract_shingles,
            "words array<string>, shingles array<long>",
            ["item_id"],
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(
            F.slice("words", "start", window_size).alias("words"),
            F.slice("shingles", "start", window_size - width + 1).alias("shingles"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
    )


def _build_prefix_index(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Index each window by its rarest ``shingle``, recording its ``offset`` in the window."""
    shingles = windows.select(
        "words",
        "item_ids",
        "width",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    shingle_filter = _ShingleFilter.of(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, hashes = shingle_filter.passing(_tokenize(batch.column(0)))
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
            )

    frequencies = (
        docs.select(sanitized_text())
        .mapInArrow(count_shingles, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("frequency"))
    )
    rarest = F.min(F.struct(F.coalesce("frequency", F.lit(0)), "shingle", "offset"))
    return (
        lookup(shingles, frequencies, ["shingle"])
        .groupBy("words", "item_ids", "width")
        .agg(rarest["shingle"].alias("shingle"), rarest["offset"].alias("offset"))
    )


def _probe(
    docs: DataFrame, prefix_filter: _ShingleFilter, window_size: int
) -> DataFrame:
    """Return each document's candidate prefix positions and their context words."""

    def extract_probes(texts: pa.Array) -> list:
        words = _tokenize(texts)
        positions, shingles = prefix_filter.passing(words)
        offsets = row_offsets(words.counts)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        context_starts = np.maximum(positions - window_size + 1, offsets[doc_indices])
        sizes = (
            np.minimum(positions + window_size, offsets[doc_indices + 1])
            - context_starts
        )
        contexts = to_list_array(
            words.values.take(positions_in_rows(sizes, context_starts)), sizes
        )
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions - offsets[doc_indices],
                positions - context_starts,
                contexts,
            ],
            ["shingle", "position", "n_before", "nearby"],
        )
        return [
            words.counts,
            to_list_array(probes, np.bincount(doc_indices, minlength=len(texts))),
        ]

    probe_schema = (
        "struct<shingle: long, position: int, n_before: int, nearby: array<string>>"
    )
    return annotate(
        docs, extract_probes, f"n_words long, probes array<{probe_schema}>", ["doc_id"]
    )


def _find_matches(probed_docs: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the sorted matching positions (``hit``) and ``item_ids`` per contaminated ``row``."""
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate_words = F.slice("nearby", F.col("n_before") - F.col("offset") + 1, length)

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(arrays))))

    return (
        lookup(
            probed_docs.select("row", "n_words", F.inline("probes")),
            prefix_index,
            ["shingle"],
            "inner",
        )
        .filter(F.when(in_bounds, candidate_words == F.col("words")))
        .groupBy("row")
        .agg(
            collect_sorted_union(F.sequence(start, start + length - 1)).alias("hit"),
            collect_sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )


def _make_span(start: Column, last: Column) -> Column:
    return F.struct(start.alias("start"), (last + 1).alias("stop"))
