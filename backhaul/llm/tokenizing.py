"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from array import array
from bisect import bisect_right
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backhaul.llm.arrays import to_list_array, row_offsets, positions_in_rows, row_sums
from backhaul.llm.texts import (
    annotate,
    to_binary_array,
    to_flat_bytes,
    hash_words,
    is_not_space,
    split_words,
)

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 21
_TEXTS_PER_CALL = 1024
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_BYTES = 1 << 24
_CACHE_SLOTS = 1 << 23


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    seq_len: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of at most ``seq_len`` ids.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). ``tokenizer_path`` is a ``tokenizers`` file that
    only needs to exist on the driver. ``by_word`` caches the encoding of each distinct word. It is
    several times faster, but gives the same ids only if the tokenizer splits on whitespace and
    discards it.

    A null or empty text produces one piece containing ``eos_id``. Duplicate rows and rows with a
    null id are each tokenized. Other columns are ignored, and empty input returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(texts: pa.Array) -> list:
        # Workers retain broadcast values across tasks, so the encoder and its cache are reused.
        if "encoder" not in broadcast_state.value:
            encoder_cls = _CachedWordEncoder if by_word else _TextEncoder
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        ids, lengths = broadcast_state.value["encoder"].encode(texts)
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        lengths = lengths + 1
        n_pieces = -(-lengths // seq_len)
        sizes = np.minimum(
            np.repeat(lengths, n_pieces) - seq_len * positions_in_rows(n_pieces),
            seq_len,
        )
        data = ids.astype(ID_TYPE, copy=False).view(np.uint8)
        return [
            to_list_array(to_binary_array(data, sizes * ID_TYPE.itemsize), n_pieces)
        ]

    return (
        annotate(docs, tokenize_batch, "pieces array<binary>", ["doc_id"], _BATCH_BYTES)
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * seq_len).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
            "ids",
        )
    )


class _TextEncoder:
    """Encoder that passes full texts to the tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch in batched(
            texts.cast(pa.large_string()).to_pylist(), _TEXTS_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        ids = pa.concat_arrays(chunks)
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)


class _RaggedBuffer:
    """A ragged array that resizes in place, avoiding the copy an Arrow array would require.

    Row 0 always exists and is empty.
    """

    def __init__(self, typecode: str):
        self.values = array(typecode)
        self.offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.offsets.frombytes((len(self.values) + row_offsets(sizes)[1:]).tobytes())
        self.values.frombytes(values.tobytes())

    def keep_first(self, n_rows: int) -> None:
        del self.values[self.offsets[n_rows] :], self.offsets[n_rows + 1 :]

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.asarray(self.offsets)
        starts = offsets[indices]
        sizes = offsets[indices + 1] - starts
        return np.asarray(self.values)[positions_in_rows(sizes, starts)], sizes


class _CachedWordEncoder(_TextEncoder):
    """Encoder that tokenizes only uncached words. The cache is bounded by word count and bytes."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = _RaggedBuffer("B")
        self.ids = _RaggedBuffer("I")
        self.entries = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, is_not_space)
        vocab, indices = words.numbered()
        ids, sizes = self._look_up(vocab)
        self._make_room()
        ids = to_list_array(ids, sizes).take(indices).flatten().to_numpy()
        return ids, row_sums(sizes[indices], words.counts)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slots = hash_words(words).view(np.int64) & (_CACHE_SLOTS - 1)
        entries = self.entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(to_binary_array(*self.words.take(entries)), words)
        )
        new_words = words.take(misses)
        self.ids.extend(*super().encode(new_words))
        self.entries[slots[misses]] = entries[misses] = len(self.words) + np.arange(
            len(misses)
        )
        self.words.extend(*to_flat_bytes(new_words))
        return self.ids.take(entries)

    def _make_room(self) -> None:
        """Evict the newest entries from a full cache, as words seen first tend to be frequent."""
        capacity = min(
            bisect_right(self.words.offsets, _REMEMBERED_BYTES) - 1, _REMEMBERED_WORDS
        )
        if capacity < len(self.words):
            n_retained = capacity - capacity // 4
            self.words.keep_first(n_retained)
            self.ids.keep_first(n_retained)
            self.entries[self.entries >= n_retained] = 0
