"""Test the vectorized text helpers against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from backhaul.llm.texts import (
    hash_spans,
    hash_words,
    is_not_space,
    shingle_spans,
    split_words,
)

TEXTS = st.lists(st.text("ab\0é \n\x0b\x1c\xa0", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_if_and_only_if_words_match(texts, width):
    expected = [re.findall(rb"\S+", text.encode()) for text in texts]
    words = split_words(pa.array(["cut off", *texts])[1:], is_not_space)
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values.to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]

    shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in filter(None, expected)
        for start in range(max(len(doc_words) - width + 1, 1))
    ]
    hashes = hash_spans(
        hash_words(words.values), *shingle_spans(words.counts, width)[:2]
    ).tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )
