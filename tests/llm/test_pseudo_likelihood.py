"""Test WindowNetwork probability normalization and bidirectional learning on synthetic texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from backhaul.llm.pseudo_likelihood import (
    _PRIOR_INPUT,
    CONTEXT_OFFSETS,
    Vocabulary,
    WindowNetwork,
    fit_window_network,
    score_pseudo_likelihood,
)
from backhaul.llm.queries import pseudo_likelihood_scores
from backhaul.llm.texts import is_not_space, split_words
from backhaul.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows


def words(*texts: str):
    return split_words(pa.array(texts), is_not_space)


def make_vocabulary(tokens: list[str]) -> Vocabulary:
    counts = np.append(0, np.full(len(tokens), 1000))
    return Vocabulary(pa.array(tokens, pa.large_binary()), counts, n_other_tokens=0)


def test_masked_token_probabilities_sum_to_one():
    tokens = [f"t{n}" for n in range(200)]
    network = WindowNetwork(make_vocabulary(tokens))
    network.weights[:] = np.random.default_rng(0).normal(0, 0.3, len(network.weights))
    log_probs = network.log_probabilities(
        words(*[f"t1 t2 {token} t3" for token in [*tokens, "other"]])
    )
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1, abs=1e-4)


def reference_log_probabilities(network: WindowNetwork, token_ids: list[int]):
    """Yield each token's log probability using an unbatched reference forward pass."""
    for position, token_id in enumerate(token_ids):
        context_ids = [
            token_ids[index] if 0 <= index < len(token_ids) else network.vocabulary.edge
            for index in position + CONTEXT_OFFSETS
        ]
        hidden = np.tanh(network.embeddings[context_ids].ravel() @ network.mixer)
        exp_logits = np.exp(network.outputs @ np.append(hidden, _PRIOR_INPUT))
        class_id = network.class_of[token_id]
        class_scores = exp_logits[network.classes]
        member_ids = np.flatnonzero(network.class_of == class_id)
        yield np.log(
            class_scores[class_id]
            / class_scores.sum()
            * exp_logits[token_id]
            / exp_logits[member_ids].sum()
        )


@pytest.mark.parametrize("lengths", [[], [0], [1], [64], [61, 0, 1, 63, 700, 0, 2, 65]])
def test_scores_match_reference_across_text_run_and_batch_boundaries(
    monkeypatch, lengths
):
    monkeypatch.setattr("backhaul.llm.pseudo_likelihood._RUNS_SCORED_AT_ONCE", 3)
    monkeypatch.setattr("backhaul.llm.pseudo_likelihood._LOGITS_PER_TILE", 100)
    rng = np.random.default_rng(0)
    network = WindowNetwork(make_vocabulary([f"t{n}" for n in range(1, 300)]))
    network.weights[:] = rng.normal(0, 0.2, len(network.weights))
    texts = [rng.integers(300, size=length).tolist() for length in lengths]
    batch = words(*(" ".join(f"t{n}" for n in text) for text in texts))
    expected = [
        log_prob
        for text in texts
        for log_prob in reference_log_probabilities(network, text)
    ]
    assert network.log_probabilities(batch) == pytest.approx(expected, abs=1e-4)
    assert network.learn([batch]) == sum(lengths)


def test_untrained_network_predicts_unigram_priors_and_training_preserves_them():
    counts = np.append(0, 10**9 // np.arange(1, 300) ** 3)
    network = WindowNetwork(
        make_vocabulary([f"t{n}" for n in range(1, 300)])._replace(counts=counts)
    )
    batch = words("t1 t299 t40")
    priors = network.outputs[:, -1].copy()
    expected = np.log((counts + 1) / (counts + 1).sum())[[1, 299, 40]]
    assert network.log_probabilities(batch) == pytest.approx(expected, abs=1e-4)
    network.learn([batch] * 20)
    assert (network.outputs[:, -1] == priors).all()


def test_predicts_tokens_from_left_and_right_context():
    rng = random.Random(0)
    network = WindowNetwork(
        make_vocabulary([f"{side}{n}" for side in "lr" for n in range(10)])
    )
    network.learn([words(*[f"l{n} r{n}" for n in rng.choices(range(10), k=200)])] * 200)
    assert np.exp(network.log_probabilities(words("l3 r3"))).min() > 0.5
    assert np.exp(network.log_probabilities(words("l3 r4"))).max() < 0.1


def test_scores_are_independent_of_tile_size(monkeypatch):
    tokens = [f"t{n}" for n in range(200)]
    network = WindowNetwork(make_vocabulary(tokens))
    network.weights[:] = np.random.default_rng(0).normal(0, 0.3, len(network.weights))
    batch = words(" ".join(random.Random(0).choices([*tokens, "other"], k=2000)))
    expected = network.log_probabilities(batch)
    for tile_size in (1, 7, 2000):
        monkeypatch.setattr(
            "backhaul.llm.pseudo_likelihood._TOKENS_PER_TILE", tile_size
        )
        assert network.log_probabilities(batch) == pytest.approx(expected, abs=1e-4)


def test_embedding_update_follows_pseudo_likelihood_gradient(monkeypatch):
    monkeypatch.setattr("backhaul.llm.pseudo_likelihood._TOKENS_PER_TILE", 2)
    initial = WindowNetwork(make_vocabulary([f"t{n}" for n in range(200)]))
    initial.weights[:] = np.random.default_rng(0).normal(0, 0.2, len(initial.weights))
    trained = WindowNetwork(initial.vocabulary, initial.weights)
    batch = words("t50 t90 t0 t130 t170")
    trained.learn([batch])

    def log_likelihood(delta: np.ndarray) -> float:
        perturbed = WindowNetwork(initial.vocabulary, initial.weights)
        perturbed.embeddings[1] += delta
        return perturbed.log_probabilities(batch).sum()

    update = trained.embeddings[1] - initial.embeddings[1]
    gradient = np.array(
        [
            log_likelihood(step) - log_likelihood(-step)
            for step in np.eye(len(update)) / 100
        ]
    )
    assert update / np.linalg.norm(update) == pytest.approx(
        gradient / np.linalg.norm(gradient), abs=1e-3
    )


def test_training_is_numerically_stable_on_repeated_rare_token():
    network = WindowNetwork(make_vocabulary([f"t{n}" for n in range(10_000)]))
    network.learn([words("t7 " * 300_000)])
    assert np.isfinite(network.log_probabilities(words("t7 t7 t8 t7"))).all()


def test_out_of_vocabulary_tokens_are_scored_by_frequency(spark):
    def create_text_df(*values):
        return spark.createDataFrame([(value,) for value in values], "text string")

    corpus_df = create_text_df("the " * 50 + "word " * 22 + "pair pair xqzj")
    network = WindowNetwork(fit_window_network(corpus_df, vocabulary_size=1).vocabulary)
    tokens = ["the", "word", "pair", "xqzj", "unseen"]
    mixed_text = "word pair the word"
    scored_rows = score_pseudo_likelihood(
        create_text_df(*tokens, mixed_text, mixed_text), network
    ).collect()
    log_probs = {row.text: row.log_likelihood for row in scored_rows}
    likelihood_ratios = [
        math.exp(log_probs[token] - log_probs["xqzj"]) for token in tokens[1:]
    ]
    assert likelihood_ratios == pytest.approx([22, 2, 1, 1], rel=1e-4)
    assert sum(math.exp(log_probs[token]) for token in tokens) == pytest.approx(
        1, abs=1e-4
    )
    expected = pytest.approx(sum(map(log_probs.get, mixed_text.split())), abs=1e-4)
    assert [row.log_likelihood for row in scored_rows if row.text == mixed_text] == [
        expected
    ] * 2


def test_distinguishes_out_of_vocabulary_context_tokens():
    rng = random.Random(0)
    vocabulary = make_vocabulary([f"r{n}" for n in range(10)])._replace(
        n_other_tokens=10
    )
    vocabulary.counts[0] = 10_000
    network = WindowNetwork(vocabulary)
    network.learn(
        [words(*[f"same{n}ends r{n}" for n in rng.choices(range(10), k=200)])] * 200
    )
    match_prob, mismatch_prob = np.exp(
        network.log_probabilities(words("same3ends r3", "same4ends r3"))
    )[1::2]
    assert match_prob > 0.5
    assert mismatch_prob < 0.1


def test_averaged_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    trained = fit_window_network(docs_df.filter("doc_id % 5 > 0").repartition(3))
    trained_score, baseline_score = (
        score_pseudo_likelihood(docs_df.filter("doc_id % 5 = 0"), network)
        .selectExpr("sum(log_likelihood) / sum(n_tokens)")
        .first()[0]
        for network in (trained, WindowNetwork(trained.vocabulary))
    )
    assert trained_score > baseline_score + 0.02


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_rows_get_full_token_counts_and_scores(spark, rows):
    docs_df = documents(spark, rows)
    network = fit_window_network(docs_df, vocabulary_size=100)
    scored_rows = score_pseudo_likelihood(docs_df, network).collect()
    assert to_multiset([row[:-3] for row in scored_rows]) == to_multiset(docs_df)
    assert sum(row.n_tokens for row in scored_rows) == network.vocabulary.counts.sum()
    for row in scored_rows:
        assert row.n_tokens == len((row.text or "").split())
        if row.n_tokens:
            assert (
                1
                < row.perplexity
                == pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
            )
        else:
            assert (row.log_likelihood, row.perplexity) == (0, None)


def test_every_sample_document_gets_a_score(spark, sample_dir):
    scored_df = pseudo_likelihood_scores(spark, sample_dir).filter("log_likelihood < 0")
    assert to_multiset(scored_df, "doc_id") == to_multiset(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
