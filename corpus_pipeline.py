"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last are filters that leave the
retained rows unchanged. The classifiers are trained on the labelled documents in the data
directory, regardless of what earlier stages have removed.

Every stage treats null text as empty, and texts are never truncated. Other columns pass through
regardless of their names and values. Empty input produces empty output. Duplicate rows are kept or
dropped together, except in near-duplicate removal, which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from backhaul.llm.decontamination import drop_contaminated
from backhaul.llm.near_duplicates import drop_near_duplicates
from backhaul.llm.packing import pack_pieces
from backhaul.llm.quality import drop_low_quality, fit_quality
from backhaul.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_labels,
    tokenize_documents,
)
from backhaul.llm.toxicity import drop_toxic, fit_toxicity
from backhaul.session import session_settings
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the byte-level network classifies as high quality."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the subword classifier flags as toxic."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, Jaccard >= 80%)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a 10-word n-gram from a benchmark item, or a whole item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    # Small Arrow batches leave worker memory free for the tokenizer and its cache.
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}):
        return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
