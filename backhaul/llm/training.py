"""Shared classifier training utilities: bounded sampling of labelled texts and an optimizer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm.texts import sanitized_text
from backhaul.operators.skew import lookup
from backhaul.sources.workspace import materialize

MAX_EXAMPLES = 4000
MAX_BYTES = 16 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Sample up to ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; the result has ``text`` and ``label``. Classes are
    roughly balanced where enough texts are available. Sampling uses a hash of the text, so it is
    independent of partitioning and duplicates count once. Null ids, null labels, null or empty
    texts and ids with conflicting labels are excluded.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(F.col("label") == F.col("other"))
    )
    hashed = docs.select("doc_id", sanitized_text(), F.xxhash64("text").alias("draw"))
    candidates = materialize(
        hashed.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
        .filter(F.col("bytes") > 0)
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    with_class_counts = lookup(
        candidates, candidates.groupBy("label").count(), ["label"], "inner"
    )
    keys = ["doc_id", "draw", "label"]
    ranked = with_class_counts.orderBy(expected_rank, "label").select(*keys, "bytes")
    sampled_keys, remaining_bytes = [], max_bytes
    for *key, size in ranked.take(max_examples):
        if size <= remaining_bytes:
            sampled_keys.append(key)
            remaining_bytes -= size
    keys_df = create_literal_df(
        docs.sparkSession, sampled_keys, candidates.select(*keys).schema
    )
    return (
        hashed.join(F.broadcast(keys_df), ["doc_id", "draw"])
        .select("text", "label")
        .distinct()
    )


def collect_examples(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect ``sample_labelled_texts`` output as sorted texts and a ``label == 1`` mask."""
    examples = sample_df.select(
        "text", (F.col("label").cast("int") == 1).alias("label")
    ).toArrow()
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    return examples["text"].combine_chunks(), examples["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-8

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self.steps += 1
        lr *= (1 - self.SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self.steps
        )
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self.state, gradients, strict=True
        ):
            exp_avg += (1 - self.MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self.SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + self.EPSILON)
