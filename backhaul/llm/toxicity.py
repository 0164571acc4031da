"""Toxicity classifier using subword embeddings (Joulin et al. and Bojanowski et al., 2017).

Each word and each of its character n-grams is hashed to an embedding. A text's embeddings are
averaged and fed to a linear softmax layer, and both are trained jointly. This handles unseen
misspellings, which share most of their n-grams with the original word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backhaul.llm.arrays import GOLDEN_GAMMA, to_list_array, positions_in_rows, row_sums
from backhaul.llm.texts import (
    Words,
    annotate,
    to_flat_bytes,
    hash_words,
    iter_text_batches,
    is_letter_or_digit,
    filter_by_text,
    split_words,
)
from backhaul.llm.training import (
    MAX_BYTES,
    MAX_EXAMPLES,
    Adam,
    collect_examples,
    sample_labelled_texts,
    sigmoid,
)

NGRAM_SIZES = range(3, 7)

_BUCKET_BITS = 22
_EMBEDDING_DIM = 8
# Smooth each average with this many zero vectors so one borderline word cannot flag a short text.
_NEUTRAL_SUBWORDS = 1000
_USES_PER_TEXT = 3
_LEAST_LIFT = 4
_LEAST_EVIDENCE = 20
_FEWEST_EMBEDDINGS, _MOST_EMBEDDINGS = 64, 1 << 14
_STEPS, _RATE, _WEIGHT_DECAY = 300, 0.2, 1e-8


class ToxicityModel(NamedTuple):
    """Embeddings for the selected hash ``buckets`` (all others are zero) and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = _tokenize(texts)
        vocab, indices = words.numbered()
        buckets, sizes = _hash_subwords(vocab)
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.margins()
        totals = row_sums(
            row_sums(margins[buckets], sizes).astype(float)[indices], words.counts
        )
        return self.softmax(
            totals / (row_sums(sizes[indices], words.counts) + _NEUTRAL_SUBWORDS)
        )

    def margins(self) -> np.ndarray:
        """Return each embedding's toxic minus clean logit. These are linear, so can be averaged."""
        return self.embeddings @ (self.output[1] - self.output[0])

    def softmax(self, mean_margins: np.ndarray) -> np.ndarray:
        """Return the probability of the toxic class under the two-class softmax."""
        return sigmoid(mean_margins + self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Train on a bounded sample from ``sample_labelled_texts``. A ``label`` of 1 means toxic."""
    return train_embeddings(
        *collect_examples(sample_labelled_texts(docs, labels, max_examples, max_bytes))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None
) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    A text that is null or has no words gets the model's base score. The score depends only on the
    text, so duplicate rows get the same score. The columns in ``keep`` (all by default) pass
    through, including nulls. Empty input returns no rows.
    """
    return annotate(
        docs, lambda texts: [model.probabilities(texts)], "score double", keep
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the unmodified rows that ``score_toxicity`` would score below ``threshold``."""
    return filter_by_text(docs, lambda texts: model.probabilities(texts) < threshold)


def train_embeddings(
    texts: pa.Array, is_toxic: np.ndarray, steps: int = _STEPS
) -> ToxicityModel:
    """Jointly fit embeddings and softmax. With no examples, every text is classified as clean."""
    buckets = _select_toxic_buckets(texts, is_toxic)
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), _EMBEDDING_DIM)),
        np.random.default_rng(0).normal(0, 1, (2, _EMBEDDING_DIM)),
        np.array([1.0, -1.0]),
    )
    if not len(texts):
        return model
    indices, weights, sizes = _compute_embedding_weights(texts, buckets)
    optimizer = Adam([model.embeddings, model.output, model.bias])
    for step in range(steps):
        predictions = model.softmax(row_sums(model.margins()[indices] * weights, sizes))
        errors = (predictions - is_toxic) / len(texts)
        margin_grads = np.bincount(
            indices, np.repeat(errors, sizes) * weights, len(buckets)
        )
        direction = model.output[1] - model.output[0]
        gradients = [
            np.outer(margin_grads, direction) + _WEIGHT_DECAY * model.embeddings,
            np.outer([-1, 1], margin_grads @ model.embeddings)
            + _WEIGHT_DECAY * model.output,
            np.array([-1, 1]) * errors.sum(),
        ]
        optimizer.step(gradients, _RATE * (1 - step / steps))
    return model


def _select_toxic_buckets(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select the buckets overrepresented in toxic texts, by descending G-test statistic.

    A few offensive words must outweigh hundreds of harmless ones. With an embedding for every
    subword, the model would overfit to the harmless words in its training examples.
    """
    observed = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for bag, label in zip(_iter_subword_bags(texts), is_toxic.astype(int)):
        buckets, counts = np.unique(bag, return_counts=True)
        observed[label][buckets] += np.minimum(counts, _USES_PER_TEXT)
    candidates = np.flatnonzero(observed[1])
    totals = observed.sum(axis=1) + 1
    expected = np.outer(totals / totals.sum(), observed[:, candidates].sum(axis=0))
    ratios = np.maximum(observed[:, candidates], 0.5) / expected
    g_scores = 2 * (observed[:, candidates] * np.log(ratios)).sum(axis=0)
    g_scores[ratios[1] < _LEAST_LIFT * ratios[0]] = 0
    n_selected = np.clip(
        (g_scores >= _LEAST_EVIDENCE).sum(), _FEWEST_EMBEDDINGS, _MOST_EMBEDDINGS
    )
    return candidates[np.argsort(-g_scores, kind="stable")[:n_selected]]


def _compute_embedding_weights(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened embedding indices, their mean-pooling weights, and the count per text."""
    bucket_to_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    indices, weights = [], []
    for bag in _iter_subword_bags(texts):
        bag_indices = bucket_to_index[bag]
        bag_indices, counts = np.unique(
            bag_indices[bag_indices >= 0], return_counts=True
        )
        indices.append(bag_indices)
        weights.append(counts / (len(bag) + _NEUTRAL_SUBWORDS))
    return (
        np.concatenate(indices),
        np.concatenate(weights),
        np.array([len(idx) for idx in indices]),
    )


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all subwords in each text."""
    for words in map(_tokenize, iter_text_batches(texts)):
        vocab, indices = words.numbered()
        subwords = to_list_array(*_hash_subwords(vocab))
        for word_indices in np.split(indices, np.cumsum(words.counts)[:-1]):
            yield subwords.take(word_indices).flatten().to_numpy()


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), is_letter_or_digit)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword hash buckets and the subword count of each word."""
    words = words.cast(pa.large_string())
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_string()) for marker in ("<", ">", "")
    )
    wrapped = pc.binary_join_element_wise(prefix, words, suffix, separator)
    lengths = pc.utf8_length(wrapped).to_numpy()
    characters = np.frombuffer(
        to_flat_bytes(wrapped)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    positions = positions_in_rows(lengths)
    remaining = np.repeat(lengths, lengths) - positions

    buckets = np.zeros((len(characters), 1 + len(NGRAM_SIZES)), np.int32)
    buckets[positions == 0, 0] = hash_words(words) >> 64 - _BUCKET_BITS
    hashes = np.zeros(len(characters), np.uint64)
    padded = np.pad(characters, (0, NGRAM_SIZES[-1]))
    for size in range(1, NGRAM_SIZES[-1] + 1):
        hashes = (hashes + padded[size - 1 :][: len(hashes)]) * GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            buckets[:, 1 + NGRAM_SIZES.index(size)] = hashes >> 64 - _BUCKET_BITS
    is_valid = np.stack(
        [positions == 0, *(remaining >= size for size in NGRAM_SIZES)], axis=1
    )
    sizes = 1 + sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    return buckets[is_valid], sizes
