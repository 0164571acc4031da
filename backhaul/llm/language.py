"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM
trained on just two closely related languages can focus on the few features that separate them.
Only pairs of families and pairs within a family need an SVM, rather than all pairs of languages.
"""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm.arrays import row_offsets, row_indices
from backhaul.llm.texts import annotate, to_flat_bytes, iter_text_batches, is_letter
from backhaul.llm.training import (
    MAX_BYTES,
    MAX_EXAMPLES,
    sample_labelled_texts,
    sigmoid,
)
from backhaul.sources.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Unlisted languages each form their own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en is nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
}

_LONGEST_NGRAM = 4
_FEATURE_BITS = 13
_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_LENGTHS = (24, 96)
_COST, _EPOCHS = 1.0, 8
# Scale the sigmoid so that a margin of 1 maps to about 98% confidence.
_SCORE_STEEPNESS = 4.0


class OneVsOneClassifier(NamedTuple):
    """Class labels and one column of SVM weights per class pair, in ``combinations`` order."""

    candidates: list[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence from its smallest pairwise margin."""
        n_classes = len(self.candidates)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        i, j = np.triu_indices(n_classes, 1)
        margins[:, i, j] = features @ self.machines
        margins[:, j, i] = -margins[:, i, j]
        confidence = sigmoid(_SCORE_STEEPNESS * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        labels = np.array(self.candidates, object)
        return labels[predictions], confidence[np.arange(len(predictions)), predictions]


class LanguageModel(NamedTuple):
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and a confidence score from 0 to 1."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _extract_features(texts)
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            families, family_scores = self.families.decide(features)
            for family, classifier in self.languages.items():
                in_family = has_letter & (families == family)
                languages[in_family], scores[in_family] = classifier.decide(
                    features[in_family]
                )
            scores *= family_scores
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Training data comes from ``sample_labelled_texts``, capped by ``max_examples`` and
    ``max_bytes``. Each SVM is fitted in its own task. Rows with a null ID, text or language are
    ignored.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = materialize(sample_labelled_texts(docs, labels, max_examples, max_bytes))
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    codes_by_family = {}
    for (language,) in sorted(sample.select("label").distinct().collect()):
        codes_by_family.setdefault(family_by_code.get(language, language), []).append(
            language
        )

    # Classes per classifier, each a list of languages. The family classifier comes first.
    class_groups = [
        list(codes_by_family.values()),
        *([[code] for code in codes] for codes in codes_by_family.values()),
    ]
    pair_labels = [
        (classifier_id, pair_id, language, sign)
        for classifier_id, classes in enumerate(class_groups)
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for class_languages, sign in zip(class_pair, (1, -1))
        for language in class_languages
    ]
    pair_labels = create_literal_df(
        docs.sparkSession, pair_labels, "vote int, pair int, label string, sign int"
    )
    fitted_svms = (
        sample.join(F.broadcast(pair_labels), "label")
        .groupBy("vote", "pair")
        .applyInArrow(_fit_svm, "vote int, pair int, weights binary")
    )
    weights = [b""] * len(class_groups)
    for svm in sorted(fitted_svms.collect()):
        weights[svm.vote] += svm.weights
    family_weights, *language_weights = (
        np.frombuffer(buffer, np.float32).reshape(-1, 1 << _FEATURE_BITS).T
        for buffer in weights
    )
    return LanguageModel(
        OneVsOneClassifier(list(codes_by_family), family_weights),
        {
            family: OneVsOneClassifier(codes_by_family[family], svm_weights)
            for family, svm_weights in zip(codes_by_family, language_weights)
        },
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: list[str] | None = None
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and ``score``, predicted from the full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties go to the class with the largest minimum pairwise margin. Duplicate
    rows get identical results. Columns in ``keep`` (all by default) are passed through. Empty input
    returns no rows.
    """
    return annotate(docs, model.predict, "lang_pred string, score double", keep)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    data, sizes = to_flat_bytes(pc.utf8_lower(texts))
    normalized = np.where(is_letter(data), data, np.uint8(ord(" ")))
    # Pad with spaces so that no n-gram spans two texts.
    pad_positions = np.repeat(row_offsets(sizes), _LONGEST_NGRAM - 1)
    normalized = np.insert(normalized, pad_positions, ord(" ")).astype(np.uint32)
    feature_offsets = row_indices(sizes + _LONGEST_NGRAM - 1) << _FEATURE_BITS

    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    ngrams = np.zeros(len(feature_offsets), np.uint32)
    for size in range(1, _LONGEST_NGRAM + 1):
        ngrams = (
            ngrams << 8 | normalized[_LONGEST_NGRAM - size :][: len(feature_offsets)]
        )
        np.add.at(
            counts,
            feature_offsets + (ngrams * _MULTIPLIER >> 32 - _FEATURE_BITS),
            np.float32(1),
        )
    counts = counts.reshape(len(texts), -1)
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a squared-hinge SVM using dual coordinate descent (Hsieh et al., ICML 2008).

    Long texts are easy to classify, so the training data is augmented with short excerpts.
    """
    examples = examples.sort_by([("text", "ascending"), ("sign", "ascending")])
    texts = examples["text"].to_pylist()
    signs = examples["sign"].to_pylist()
    excerpts = [
        text[len(text) // 2 :][:size] for size in _EXCERPT_LENGTHS for text in texts
    ]
    signs *= 1 + len(_EXCERPT_LENGTHS)
    sparse_rows = [
        (np.flatnonzero(row).astype(np.int16), row[row > 0])
        for batch in iter_text_batches(pa.array(texts + excerpts))
        for row in _extract_features(batch)
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(sparse_rows)
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * _COST)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(sparse_rows)).tolist():
            (indices, values), sign, dual = sparse_rows[i], signs[i], duals[i]
            gradient = sign * float(weights.take(indices) @ values) - 1 + ridge * dual
            duals[i] = max(dual - gradient / (1 + ridge), 0.0)
            if duals[i] != dual:
                weights[indices] += (duals[i] - dual) * sign * values
    return examples.select(["vote", "pair"])[:1].append_column(
        "weights", [[weights.tobytes()]]
    )
