"""Run the corpus operators on a directory of tables, using production settings.

==============  ============================================================
``documents``   ``doc_id``, ``text``, ``lang`` and any other columns
``labels``      ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1
``benchmark``   ``item_id`` and ``text`` of the evaluation items to exclude
``embeddings``  ``vec_id`` and ``embedding``, an array of floats
==============  ============================================================
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.llm.decontamination import find_contamination
from backhaul.llm.language import fit_language_model, identify_languages
from backhaul.llm.near_duplicates import group_near_duplicates
from backhaul.llm.packing import pack_pieces
from backhaul.llm.pseudo_likelihood import fit_window_network, score_pseudo_likelihood
from backhaul.llm.quality import fit_quality, score_quality
from backhaul.llm.search import quantize, top_k
from backhaul.llm.sharding import shard_by_bytes
from backhaul.llm.tokenizing import tokenize_pieces
from backhaul.llm.toxicity import fit_toxicity, score_toxicity
from backhaul.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
ROW_OVERHEAD_BYTES = 16


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector id, find the top five other vectors by quantized inner product."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbours = top_k(
        vectors, vectors.filter(F.col("id") % 50 == 0), k=5, exclude_own=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards of near-equal byte size, keeping duplicates adjacent.

    A null text has no bytes, so its size is just the row overhead and its checksum is 0.
    """
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    sharded = shard_by_bytes(
        _read_texts(spark, data_dir), 40, size, F.xxhash64("text"), F.col("doc_id")
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    held_out = _in_fold(1, folds=3)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(
        _read_texts(spark, data_dir), model, keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _to_predictions(
        score_toxicity(docs, model, keep=["doc_id"]), held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").filter(~held_out))
    return _to_predictions(
        score_quality(docs, model, keep=["doc_id"]), held_out, QUALITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a group, linking those that share 85% of their three-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, percent=85
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_texts(spark, data_dir)
    return score_pseudo_likelihood(docs, fit_window_network(docs), keep=["doc_id"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    overlap = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_documents(_read_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents as pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
