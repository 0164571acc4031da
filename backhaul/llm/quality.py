"""Score document quality with a byte-level convolutional network.

Each text is split into overlapping byte chunks. A convolution over the byte embeddings, followed by
max pooling and a dense layer, produces one logit per chunk. The document's probability is the
sigmoid of the mean chunk logit. The model is language-agnostic and needs no tokenizer.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from backhaul.llm.arrays import row_offsets, positions_in_rows, row_sums
from backhaul.llm.texts import annotate, to_flat_bytes, filter_by_text
from backhaul.llm.training import (
    MAX_BYTES,
    MAX_EXAMPLES,
    Adam,
    collect_examples,
    sample_labelled_texts,
    sigmoid,
)

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16

_PADDING = 256
_EMBEDDING = 8
_FILTER_BYTES = 5
_FILTERS = 32
_HIDDEN = 32
_CHUNKS_PER_BATCH = 16
_STEPS = 500
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 3
_RATE = 0.02


class QualityModel(NamedTuple):
    """Weights of the quality classifier."""

    embeddings: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks = _Chunks(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            _, feature_maps = self._convolve(chunks.read(batch_slice))
            logits[batch_slice] = self._hidden(feature_maps.max(axis=0)) @ self.output
        return sigmoid(
            row_sums(logits, chunks.counts) / chunks.counts + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, targets: np.ndarray) -> "QualityModel":
        """Return the gradients of the mean cross-entropy loss.

        Every text must have the same number of chunks, stored consecutively.
        """
        windows, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        pooled = feature_maps.max(axis=0)
        hidden = self._hidden(pooled)
        logits = (hidden @ self.output).reshape(len(targets), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            sigmoid(logits) - targets, len(chunks) // len(targets)
        ) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.dense.T
        # Max pooling backpropagates only through each filter's argmax window.
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        byte_ids = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
            rows, max_positions
        ].ravel()
        return QualityModel(
            np.stack(
                [np.bincount(byte_ids, grad, _PADDING + 1) for grad in grad_windows.T],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", windows[max_positions, rows], grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, both indexed by (position, chunk)."""
        embedded = self.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1))
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return windows, feature_maps.reshape(len(windows), len(chunks), -1)

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.dense + self.dense_bias)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Train on a bounded sample from ``sample_labelled_texts``; ``label`` 1 means high quality."""
    return train_network(
        *collect_examples(sample_labelled_texts(docs, labels, max_examples, max_bytes))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: list[str] | None = None
) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is high quality.

    A null text is scored as an empty string, which is a single chunk of padding. The score depends
    only on the text, so duplicate rows get the same score. Columns in ``keep`` (default: all) pass
    through, including nulls. Empty input returns no rows.
    """
    return annotate(
        docs, lambda texts: [model.probabilities(texts)], "score double", keep
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return filter_by_text(docs, lambda texts: model.probabilities(texts) >= threshold)


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int = _STEPS
) -> QualityModel:
    """Train with class-balanced sampling. With no examples, every text is rated high quality."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = QualityModel(
        init_weights(_PADDING + 1, _EMBEDDING, scale=0.3),
        init_weights(_FILTER_BYTES * _EMBEDDING, _FILTERS, scale=0.15),
        init_weights(_FILTERS, _HIDDEN, scale=0.1),
        init_weights(_HIDDEN, scale=0),
        init_weights(_HIDDEN, scale=0),
        init_weights(1, scale=0),
    )
    if not len(texts):
        return model._replace(output_bias=np.ones(1, np.float32))
    chunks, optimizer = _Chunks(texts), Adam(model)
    sample_weights = 1 / np.bincount(labels)[labels.astype(int)]
    for step in range(steps):
        # A few random chunks per text give an unbiased estimate of its mean logit.
        batch_indices = rng.choice(
            len(texts), _TEXTS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        text_indices = np.repeat(batch_indices, _CHUNKS_PER_TEXT)
        chunk_indices = row_offsets(chunks.counts)[text_indices] + rng.integers(
            chunks.counts[text_indices]
        )
        gradients = model.gradients(chunks.read(chunk_indices), labels[batch_indices])
        optimizer.step(gradients, _RATE * (1 - step / steps))
    return model


class _Chunks:
    """Overlapping byte chunks for a batch of texts.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """

    def __init__(self, texts: pa.Array):
        data, sizes = to_flat_bytes(texts)
        stride = CHUNK_BYTES - CHUNK_OVERLAP
        max_offsets = np.maximum(sizes - CHUNK_BYTES, 0)
        self.counts = 1 - (-max_offsets // stride)
        chunk_offsets = np.minimum(
            stride * positions_in_rows(self.counts), np.repeat(max_offsets, self.counts)
        )
        self.starts = np.repeat(row_offsets(sizes)[:-1], self.counts) + chunk_offsets
        self.sizes = np.repeat(np.minimum(sizes, CHUNK_BYTES), self.counts)
        self.from_each_byte = sliding_window_view(
            np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )

    def read(self, indices: slice | np.ndarray) -> np.ndarray:
        in_bounds = np.arange(CHUNK_BYTES) < self.sizes[indices, None]
        return np.where(
            in_bounds, self.from_each_byte[self.starts[indices]], np.intp(_PADDING)
        )
