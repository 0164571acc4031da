"""Held-out tests for quality, toxicity and language models. Insults and languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm.language import fit_language_model, identify_languages
from backhaul.llm.quality import QualityModel, fit_quality, score_quality, train_network
from backhaul.llm.queries import document_languages, quality_scores, toxicity_scores
from backhaul.llm.toxicity import fit_toxicity, score_toxicity, train_embeddings
from backhaul.llm.training import sample_labelled_texts
from backhaul.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "table", "is_right", "fold"),
    [
        (quality_scores, "labels", "predicted = quality", (4, 2)),
        (toxicity_scores, "labels", "predicted = toxic", (5, 0)),
        (document_languages, "documents", "lang_pred = lang", (3, 1)),
    ],
)
def test_held_out_accuracy(spark, large_sample_dir, query, table, is_right, fold):
    ground_truth = read_table(spark, large_sample_dir, table)
    scored_df = query(spark, large_sample_dir).join(ground_truth, "doc_id", "left")
    rows = scored_df.selectExpr(
        "doc_id", "held_out", "score", f"{is_right} AS is_right"
    ).collect()
    assert len(rows) == read_table(spark, large_sample_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in rows
    )
    is_correct = [
        row.is_right for row in rows if row.held_out and row.is_right is not None
    ]
    assert np.mean(is_correct) > 0.985


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 20)) for n in range(300)] + [
        (n, "copy") for n in range(300, 600)
    ]
    labels = create_literal_df(
        spark,
        [(n, int(n < 10)) for n in range(600)] + [(0, 0), (1, None)],
        LABEL_SCHEMA,
    )
    docs = documents(spark, rows * 2)
    sample = to_multiset(sample_labelled_texts(docs, labels, max_examples=50))
    assert sample == to_multiset(
        sample_labelled_texts(docs.repartition(3), labels, max_examples=50)
    )
    assert (len(sample), sample.total(), sum(label for _, label in sample)) == (
        50,
        50,
        9,
    )
    byte_limited_sample = to_multiset(
        sample_labelled_texts(docs, labels, max_bytes=1000)
    )
    assert 800 < sum(len(text) for text, _ in byte_limited_sample) <= 1000


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_fits_edge_case_rows_and_scores_depend_only_on_text(spark, fit, score):
    docs = documents(spark, make_edge_case_rows())
    labels = create_literal_df(
        spark,
        [(None, 1), (20, None), *((n, n % 2) for n in range(-7, 8))],
        LABEL_SCHEMA,
    )
    scored_df = score(docs, fit(docs, labels))
    assert to_multiset(scored_df.drop("score")) == to_multiset(docs.drop("score"))
    scores = {
        (text or "", round(value, 4))
        for text, value in to_multiset(scored_df, "text", "score")
    }
    assert len(scores) == len(dict(scores))
    assert all(0 <= value <= 1 for _, value in scores)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = train_network(pa.array([], pa.string()), np.array([], bool))
    model = QualityModel(*[rng.normal(0, 0.2, weights.shape) for weights in untrained])
    chunks = rng.integers(32, 127, (2, 256))
    targets = np.array([1, 0])
    texts = pa.array([bytes(chunk.tolist()) for chunk in chunks])

    for name, weights, gradient in zip(
        model._fields, model, model.gradients(chunks, targets)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        probs_plus, probs_minus = (
            model._replace(**{name: weights + s}).probabilities(texts)
            for s in (step, -step)
        )
        loss_delta = (
            np.log(
                abs(1 - targets - probs_minus) / abs(1 - targets - probs_plus)
            ).mean()
            / 2
        )
        assert (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-3)


def test_trailing_noise_lowers_quality_score():
    clean = [generate_text(n, 100) for n in range(20)]
    noisy = [text.replace(" ", "### ") for text in clean]
    model = train_network(pa.array(clean + noisy), np.arange(40) < 20, steps=40)
    clean_score, noisy_score = model.probabilities(
        pa.array([generate_text(99, 1000), generate_text(99, 1000) + noisy[0] * 40])
    )
    assert noisy_score < 0.3 and clean_score > 0.9


def test_unseen_misspellings_of_insults_are_classified_as_toxic():
    rng = random.Random(0)
    insults = ["blockbrain", "dimwaffle", "muckspout"]
    clean = [generate_text(n, 60) for n in range(200)]
    toxic = [f"{text} {' '.join(rng.choices(insults, k=2))}" for text in clean[100:]]
    model = train_embeddings(pa.array(clean[:100] + toxic), np.arange(200) >= 100)
    suffixes = [
        "",
        " blokbrains dimwafffle muckspoutt",
        " BLOCKBRA1N dimmwaffle muckspuot",
    ]
    scores = model.probabilities(
        pa.array([generate_text(999, 60) + suffix for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [False, True, True]


def test_distinguishes_languages_within_and_across_families(spark):
    examples = [
        (n, generate_text(n, 60, code), code)
        for n, code in enumerate(list(SYLLABLES) * 20)
    ]
    examples += [
        (100, "漢字 と かな", "xx"),
        (101, generate_text(0, 60), None),
        (102, None, "it"),
    ]
    model = fit_language_model(
        create_literal_df(spark, examples, "doc_id long, text string, lang string")
    )
    assert {
        family: classifier.candidates for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "xx": ["xx"],
    }

    expected = {generate_text(500, 8, code).upper(): code for code in SYLLABLES} | {
        "かな": "xx"
    }
    expected |= dict.fromkeys([None, "", "?!", "12 € \U0001f4e6"], "und")
    expected[generate_text(1, 500, "de") + " " + generate_text(1, 20_000, "fr")] = "fr"
    docs = documents(spark, [*make_edge_case_rows(), *enumerate(expected)])
    predictions = identify_languages(docs, model)
    assert to_multiset(predictions.drop("lang_pred", "score")) == to_multiset(
        docs.drop("score")
    )
    assert expected.items() <= to_multiset(predictions, "text", "lang_pred").keys()
    assert predictions.filter(~F.col("score").between(0, 1)).isEmpty()


def test_language_is_undetermined_without_training_examples(spark):
    empty_df = create_literal_df(spark, [], "doc_id long, text string, lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    predictions = identify_languages(documents(spark, [(1, "a")]), model, keep=[])
    assert predictions.collect() == [("und", 0)]
