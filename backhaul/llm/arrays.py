"""NumPy helpers for ragged arrays, stored as a flat array of values plus per-row sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_rows(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Return each value's position within its row, offset by that row's entry in ``starts``."""
    offsets = row_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, row_offsets(sizes)[:-1][non_empty], axis=0
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Convert flat values and row sizes to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(row_offsets(sizes), pa.int32()), values)


def iter_batch_slices(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own batch."""
    offsets, start = row_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
