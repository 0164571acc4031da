"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import random
import re

from backhaul.frames import create_literal_df
from backhaul.llm.decontamination import drop_contaminated, find_contamination
from backhaul.llm.queries import benchmark_overlap
from tests.helpers import to_multiset
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string, words string"


def tokenize_words(text) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def assert_matches_brute_force_search(spark, rows, items, window) -> None:
    ngram_index, expected = {}, []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_ids)),
            )
        )

    contamination_df = find_contamination(
        documents(spark, rows), create_literal_df(spark, items, ITEM_SCHEMA), window
    )
    actual = [
        (
            *counts,
            tuple(position for span in spans for position in range(*span)),
            tuple(item_ids),
        )
        for *counts, spans, item_ids in contamination_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_overlapping_short_and_boundary_ngrams_with_small_vocabulary(spark):
    rng = random.Random(0)

    def generate_rows(count, min_words, max_words):
        sizes = [rng.randint(min_words, max_words) for _ in range(count)]
        return list(
            enumerate(
                ", ".join(rng.choices(["a", "A", "b", "é", "É"], k=n)) for n in sizes
            )
        )

    assert_matches_brute_force_search(
        spark,
        generate_rows(300, 0, 30),
        [*generate_rows(12, 3, 9), (99, "É é")],
        window=5,
    )


def test_edge_case_documents_and_benchmark_items(spark):
    tail = " ".join(generate_text(0, 120_000).split()[-12:])
    items = [
        (1, tail),
        (1, tail),
        (None, generate_text(2, 10)),
        (3, "A!"),
        (4, None),
        (5, "..."),
    ]
    items.append((6, generate_text(3, 9)))
    assert_matches_brute_force_search(spark, make_edge_case_rows(), items, window=10)


def test_empty_benchmark_yields_no_contamination(spark):
    assert_matches_brute_force_search(spark, [(1, "a b"), (2, None)], [], window=10)


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    item = generate_text(1, 20)
    clean_rows = [
        (1, generate_text(1, 9)),
        (None, generate_text(2, 20)),
        (None, None),
        (2, None),
    ] * 2
    docs = documents(
        spark, [*clean_rows, (1, item), (None, item.upper()), (3, generate_text(1, 10))]
    )
    decontaminated_df = drop_contaminated(
        docs, create_literal_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert to_multiset(decontaminated_df) == to_multiset(documents(spark, clean_rows))


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_matches_reference_sql(benchmark_overlap, spark, sample_dir)
