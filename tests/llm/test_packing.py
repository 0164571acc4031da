"""Test token IDs against the reference tokenizer and their round trip through packed sequences."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backhaul.frames import create_literal_df
from backhaul.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from backhaul.llm.queries import TOKENIZER_FILE, packed_sequences
from backhaul.llm.tokenizing import ID_TYPE, _CachedWordEncoder, tokenize_pieces
from backhaul.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def assert_contiguous(rows, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


def test_best_two_fit_uses_two_sequences_where_greedy_packing_needs_three():
    assert list(best_two_fit({4: 2, 3: 4}, capacity=10)) == [({4: 1, 3: 2}, 2)]


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4) | st.integers(1, 10**12)))
def test_best_two_fit_packs_all_chunks_with_bounded_pattern_count(counts):
    patterns = list(best_two_fit(counts, 30))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(patterns) <= 90


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_round_trip_through_packed_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr("backhaul.llm.tokenizing._REMEMBERED_WORDS", 8)
    monkeypatch.setattr("backhaul.llm.tokenizing._CACHE_SLOTS", 16)
    monkeypatch.setattr("backhaul.llm.tokenizing._BATCH_BYTES", 8192)
    rng = random.Random(0)
    parts = [*" \n\x0b\x1c\x85\xa0́'sΣA1.", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(parts, k=20))) for n in range(100, 400)),
    ]
    chunks_df = tokenize_pieces(
        documents(spark, rows), tokenizer_path(name), 512, 1, by_word
    )
    packed_df = pack_pieces(chunks_df, 512)

    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous(packed_rows, 512)
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert to_multiset(unpacked_chunks) == to_multiset(
        reference_chunks(rows, name, 512)
    )


def test_word_cache_stays_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr("backhaul.llm.tokenizing._REMEMBERED_BYTES", 1000)
    encoder = _CachedWordEncoder(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    for repeats in [*range(1, 400, 20), *range(1, 400, 20)]:
        text = f"again {'漢字' * repeats} again"
        ids, _ = encoder.encode(pa.array([text]))
        assert (
            ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert len(encoder.words.values) <= 1000


def test_unpackable_chunks_get_null_sequence_id_and_offset(spark):
    chunks_df = create_literal_df(
        spark, [(n, "old") for n in (None, 0, 4, 4, 9)], "length int, offset string"
    )
    assert to_multiset(pack_pieces(chunks_df, 8)) == to_multiset(
        [(None, None, None), (0, None, None), (4, 0, 0), (4, 0, 4), (9, None, None)]
    )


def test_sample_document_packing_is_near_optimal(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(docs, TOKENIZER_FILE, 4096)
    ]
    assert to_multiset([row[:5] for row in rows]) == to_multiset(expected)
    assert_contiguous(rows, 4096)
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert len({row.sequence_id for row in rows}) <= min_sequences + 1
