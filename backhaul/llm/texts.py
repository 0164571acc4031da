"""Vectorized byte, word and shingle operations, and helpers to apply them in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from backhaul.functions.text import column
from backhaul.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    row_offsets,
    positions_in_rows,
    row_sums,
    mix64,
)

# Maximum size of a batch of texts, which bounds memory usage per task.
BATCH_BYTES = 1 << 19
_BYTES_PER_ROW = 2048

_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """The flattened words of a batch of texts in order, and the word count of each text."""

    values: pa.LargeBinaryArray
    counts: np.ndarray

    def numbered(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of a-z and all non-ASCII bytes."""
    return (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of a-z, 0-9 and all non-ASCII bytes."""
    return is_letter(data) | (data >= ord("0")) & (data <= ord("9"))


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat bytes and sizes. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(row_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def split_words(
    texts: pa.Array, classify_bytes: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts into maximal runs of same-class bytes. Class 0 or False marks delimiters."""
    data, sizes = to_flat_bytes(texts)
    bounds = row_offsets(sizes)
    classes = np.pad(classify_bytes(data), 1)
    in_word = classes.astype(bool, copy=False)
    is_break = classes[:-1] != classes[1:]
    is_break[bounds] = True
    starts = np.flatnonzero(is_break & in_word[1:])
    ends = np.flatnonzero(is_break & in_word[:-1])
    values = to_binary_array(data[in_word[1:-1]], ends - starts)
    return Words(values, np.diff(np.searchsorted(starts, bounds)))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte lanes."""
    data, sizes = to_flat_bytes(words)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    starts = row_offsets(sizes)[:-1]

    def hash_lanes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        lanes = uint64_view[positions] & _LANE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(lanes + bytes_left.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_lanes(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    extra_lanes = (sizes[long_indices] - 1) // 8
    word_idx = np.repeat(long_indices, extra_lanes)
    offsets = 8 * positions_in_rows(extra_lanes, 1)
    hashes[long_indices] += row_sums(
        hash_lanes(starts[word_idx] + offsets, sizes[word_idx] - offsets), extra_lanes
    )
    return hashes


def shingle_spans(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's starting word index and width, and the shingle count per text.

    A text with at least one word but fewer than ``width`` produces a single shorter shingle.
    """
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = positions_in_rows(n_shingles, row_offsets(counts)[:-1])
    return starts, np.repeat(np.minimum(counts, width), n_shingles), n_shingles


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each span of words."""
    hashes = word_hashes[starts]
    for offset in range(1, np.max(widths, initial=1)):
        extended_hashes = mix64(hashes) + word_hashes.take(starts + offset, mode="clip")
        hashes = np.where(offset < widths, extended_hashes, hashes)
    return hashes


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by size at row boundaries. The first column must be ``sanitized_text``."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy()
        for batch_slice in iter_batch_slices(
            sizes, batch_bytes, batch_bytes // _BYTES_PER_ROW
        ):
            yield batch[batch_slice]
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into size-limited batches using ``split_batches``."""
    return (
        batch.column(0) for batch in split_batches([pa.record_batch([texts], ["text"])])
    )


def annotate(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    added_schema: str,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from each batch of ``text``, without a shuffle.

    ``added_schema`` is the DDL schema of the new columns. The input columns named in ``keep`` (all
    by default) pass through, except that a new column replaces one of the same name.
    """
    fields = StructType.fromDDL(added_schema)
    types = [to_arrow_type(field.dataType) for field in fields]
    names = docs.columns if keep is None else keep
    passthrough_cols = [
        column(name) for name in names if name.lower() not in fields.names
    ]

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            texts, *passthrough_arrays = batch.columns
            results = [
                pa.array(data).cast(dtype)
                for data, dtype in zip(batch_fn(texts), types)
            ]
            yield pa.record_batch([*passthrough_arrays, *results], names=schema.names)

    schema = StructType([*docs.select(*passthrough_cols).schema, *fields])
    input_cols = [
        col.alias(f"_{i}")
        for i, col in enumerate([sanitized_text(), *passthrough_cols])
    ]
    return docs.select(*input_cols).mapInArrow(annotate_batches, schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the unmodified rows whose ``text`` satisfies ``predicate``, without a shuffle."""

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(batch) for batch in iter_text_batches(texts)])
        )

    return docs.where(is_accepted(sanitized_text()))
