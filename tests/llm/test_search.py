"""Test MaxScore top-k search against brute-force scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backhaul.frames import create_literal_df
from backhaul.llm.queries import nearest_embeddings
from backhaul.llm.search import ShardIndex, quantize, top_k
from tests.helpers import to_multiset
from tests.llm.corpus import assert_matches_reference_sql

VECTORS = st.dictionaries(st.integers(0, 6), st.integers(-4, 4))
SHARD_SCHEMA = pa.schema(
    {"id": pa.int64(), "terms": pa.list_(pa.int64()), "weights": pa.list_(pa.int64())}
)


def best(rows, query, k, excluded_id=None):
    scores = [
        (
            row_id,
            sum(
                (weight or 0) * (query.get(term) or 0)
                for term, weight in weights.items()
            ),
        )
        for row_id, weights in rows
        if row_id != excluded_id
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


def search(rows, query, k, excluded_id=None):
    records = [
        {"id": n, "terms": list(row), "weights": list(row.values())} for n, row in rows
    ]
    index = ShardIndex(pa.Table.from_pylist(records, SHARD_SCHEMA))
    query_terms = [
        (term_id, query[t])
        for term_id, t in enumerate(index.vocabulary.to_pylist())
        if t in query
    ]
    return list(
        zip(
            *index.search(
                *np.array(query_terms, np.int64).reshape(-1, 2).T, k, excluded_id
            )
        )
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(VECTORS, min_size=1, max_size=40),
    VECTORS,
    st.integers(1, 4),
    st.integers(0, 3),
)
def test_shard_search_returns_top_k_with_ties_and_negative_weights(
    vectors, query, k, excluded_id
):
    rows = list(enumerate(vectors))[::-1]
    assert search(rows, query, k, excluded_id) == best(rows, query, k, excluded_id)


def test_frequent_low_weight_term_is_probed_not_scanned(monkeypatch):
    original_probe = ShardIndex._probe
    probe_sizes = []
    monkeypatch.setattr(
        ShardIndex,
        "_probe",
        lambda *args: probe_sizes.append(len(args[2])) or original_probe(*args),
    )
    rows = [(n, {0: 1 + n % 3} | ({1: 50} if n < 6 else {})) for n in range(1000)]
    assert search(rows, {0: 1, 1: 1}, 2) == [(2, 53), (5, 53)]
    assert probe_sizes == [6]


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        search([(1, {0: 2**40})], {0: 2**40}, 1)


@pytest.mark.parametrize("k", [3, 100])
def test_top_k_is_exact_across_shards_and_blocks(spark, k):
    rng = random.Random(0)
    rows = [
        (n, {term: rng.randint(-2, 5) for term in rng.sample("abcdefgh", 3)})
        for n in range(50)
    ]
    rows += [rows[0], rows[1], (60, {}), (70, {"a": None, "only here": 1})]
    schema = "id long, weights map<string, int>, shard string"
    corpus_df = create_literal_df(spark, [*rows, (None, {"a": 99}), (80, None)], schema)
    result_df = top_k(
        corpus_df,
        corpus_df.filter("id % 10 = 0"),
        k,
        True,
        shard_postings=40,
        block_postings=10,
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (query_id, rank, *row)
            for query_id, query in dict(rows).items()
            if query_id % 10 == 0
            for rank, row in enumerate(best(rows, query, k, query_id), start=1)
        ]
    )
    assert top_k(corpus_df.limit(0), corpus_df, k).isEmpty()
    assert top_k(corpus_df, corpus_df.limit(0), k).isEmpty()


def test_quantize_drops_vectors_with_null_or_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    df = create_literal_df(spark, enumerate(vectors), "n long, weights array<float>")
    assert dict(quantize(df, "n", "weights", 256).collect()) == {
        0: {0: 128, 1: -1},
        1: {},
    }


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(nearest_embeddings, spark, sample_dir)
