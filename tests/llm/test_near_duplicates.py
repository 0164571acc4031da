"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from backhaul.llm import near_duplicates
from backhaul.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    compute_similarity_sketches,
)
from backhaul.llm.queries import near_duplicate_groups
from tests.helpers import to_multiset
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_deduplicate(rows, shingle_words, threshold_percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        is_similar = left and 100 * len(left & right) >= threshold_percent * len(
            left | right
        )
        if is_similar and None not in (left_id, right_id):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 10, 2000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(0).integers(
        2**63, size=(50, 3 * size // 2), dtype=np.uint64
    )
    left_sketches, right_sketches = (
        compute_similarity_sketches(subset.ravel(), np.full(50, size), 256)
        for subset in (elements[:, :size], elements[:, -size:])
    )
    assert left_sketches.max() < 2**63
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert estimates.std() < 1.25 * (2 / 9 / 256) ** 0.5


def test_finds_all_matches_in_cluster_spanning_many_blocks(spark):
    rng = random.Random(0)
    base = generate_text(9, 120)
    near_misses = [apply_random_edits(base, 4, rng) for _ in range(15)]
    texts = (
        [base] * 20
        + [apply_random_edits(base, 1, rng) for _ in range(15)]
        + near_misses
    )
    texts += [apply_random_edits(text, 3, rng) for text in near_misses]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_deduplicate(rows, 3, 85)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 20
    assert to_multiset(
        group_near_duplicates(documents(spark, rows), 3, 85, block_words=1300)
    ) == to_multiset(expected)


def test_templated_pages_avoid_all_pairs_block_comparison(spark, monkeypatch):
    tiles = []
    plan_tiles = near_duplicates._remaining_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_tiles",
        lambda *args: tiles.append(plan_tiles(*args)) or tiles[0],
    )
    unique_words = [[f"page{n}word{m}" for m in range(12 + n % 15)] for n in range(200)]
    rows = [
        (n, " ".join([generate_text(0, 100), *words]))
        for n, words in enumerate(unique_words)
    ]
    groups = group_near_duplicates(documents(spark, rows), 3, 85, block_words=1300)
    assert to_multiset(groups) == to_multiset(brute_force_deduplicate(rows, 3, 85))
    assert tiles[0].count() < len(rows)


def test_salting_does_not_split_large_duplicate_group(spark):
    rows = [(n, "one and the same" if n > 99 else f"text {n}") for n in range(60_000)]
    groups = group_near_duplicates(documents(spark, rows))
    assert to_multiset(groups, "doc_id", "component_id") == to_multiset(
        [(n, min(n, 100)) for n, _ in rows]
    )


def test_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "A  b",
        "a\tB",
        "É",
        "é",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=30)]
    expected = brute_force_deduplicate(rows, 3, 85)
    assert [row[2] for row in expected[-7:]] == [30, 30, 32, 33, 33, 35, 36]
    assert to_multiset(
        group_near_duplicates(documents(spark, rows), 3, 85)
    ) == to_multiset(expected)


def test_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (3, ""),
        (4, ""),
        (5, None),
        (6, "a b"),
        (None, text),
        (None, text),
    ]
    docs = documents(spark, [*expected, (1, text), (2, text + " more"), (6, "c d")])
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        documents(spark, expected)
    )


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_matches_reference_sql(near_duplicate_groups, spark, sample_dir)
