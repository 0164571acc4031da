"""Cluster short texts into themes of any number and size.

k-means on hashed TF-IDF vectors finds the large themes. A text is assigned to one only if its full
vector is similar to those of the other members. The outliers are then grouped by their most
distinctive words, which needs no cluster count and so detects a new issue while it is still rare.
Similarity and labels are computed in Spark on the unhashed words, so the full vocabulary is used.
"""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.operators.clustering import fit_clusters
from backhaul.operators.ranking import top_per_group
from backhaul.operators.skew import lookup
from backhaul.sources.workspace import materialize, materialize_with_count

# Clusters whose centers have at least this cosine similarity are merged into one theme.
THEME_MERGE_THRESHOLD = 0.4
# Minimum cosine similarity of a text to the rest of its theme, and minimum such texts per theme.
MIN_MEMBER_SIMILARITY = 0.2
MIN_TEXTS = 3
LABEL_WORDS = 5

_HASHED_FEATURES = 1 << 15
# A word's group merges into that of a higher-scoring word used by at least this share of its texts.
_SHARED_WORD_THRESHOLD = 1 / 3


def find_themes(texts: DataFrame, text_col: str, n_clusters: int) -> DataFrame:
    """Label distinct ``texts`` with their theme's top words as ``topic``; drop unassigned texts."""
    tokens = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.filter(tokens, lambda word: ~word.isin(stop_words))
    notes, n_notes = materialize_with_count(
        texts.select(text_col, words.alias("words"))
        .sortWithinPartitions(text_col)
        .withColumn("note", F.monotonically_increasing_id())
    )
    terms = materialize(_compute_tfidf_vectors(notes, n_notes))
    kmeans_topics = materialize(
        _assign_topics(terms, _assign_clusters(notes, terms, n_clusters))
    )
    outlier_terms = terms.join(kmeans_topics, "note", "left_anti")
    outlier_topics = _assign_topics(outlier_terms, _cluster_by_top_word(outlier_terms))
    return notes.join(kmeans_topics.union(outlier_topics), "note").select(
        text_col, "topic"
    )


def _compute_tfidf_vectors(notes: DataFrame, n_notes: int) -> DataFrame:
    """Return the normalized TF-IDF ``weight`` and document frequency ``uses`` per note and word."""
    counts = (
        notes.select("note", F.explode("words").alias("word"))
        .groupBy("note", "word")
        .count()
    )
    doc_freqs = counts.groupBy("word").agg(F.count("*").alias("uses"))
    weight = (1 + F.log("count")) * F.log(1 + n_notes / F.col("uses"))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("note")))
    return lookup(counts, doc_freqs, ["word"]).select(
        "note", "word", "uses", (weight / norm).alias("weight")
    )


def _assign_clusters(notes: DataFrame, terms: DataFrame, n_clusters: int) -> DataFrame:
    """Assign a k-means ``cluster`` to each note that shares a word with another note."""
    notes = materialize(
        notes.join(terms.filter(F.col("uses") > 1), "note", "left_semi")
    )
    single_cluster = notes.select("note", F.lit(0).alias("cluster"))
    if notes.isEmpty():
        return single_cluster
    vectorizer = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="counts", numFeatures=_HASHED_FEATURES
            ),
            IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    vectors = vectorizer.fit(notes).transform(notes)
    k = vectors.select(F.unwrap_udt("features")).distinct().limit(n_clusters).count()
    if k < 2:
        return single_cluster
    model = fit_clusters(vectors, k, attempts=2)
    theme_ids = F.lit(
        _merge_similar_clusters(model.clusterCenters(), model.summary.clusterSizes)
    )
    return model.transform(vectors).select(
        "note", F.get(theme_ids, "cluster").alias("cluster")
    )


def _merge_similar_clusters(centers: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Merge clusters by the cosine similarity of their centers and return each one's theme id."""
    weights = np.array([center * size for center, size in zip(centers, sizes)])
    theme_ids = np.arange(len(weights))
    while True:
        normalized = weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(
            min=1e-12
        )
        similarities = np.where(
            theme_ids[:, None] == theme_ids, 0, normalized @ normalized.T
        )
        i, j = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[i, j] < THEME_MERGE_THRESHOLD:
            return theme_ids.tolist()
        merge_mask = np.isin(theme_ids, theme_ids[[i, j]])
        weights[merge_mask], theme_ids[merge_mask] = (
            weights[i] + weights[j],
            theme_ids[i],
        )


def _cluster_by_top_word(terms: DataFrame) -> DataFrame:
    """Assign each note a ``cluster`` based on its most distinctive word among these notes."""
    score = F.round(F.sum("weight") * (F.count("*") - 1) / F.max("uses"), 9)
    word_scores = terms.groupBy("word").agg(
        F.struct(score.alias("strength"), "word").alias("lead")
    )
    scored_terms = materialize(
        lookup(terms, word_scores, ["word"]).select(
            "note",
            "lead",
            F.max("lead").over(Window.partitionBy("note")).alias("choice"),
        )
    )
    # If enough notes containing a word share a higher-scoring top word, merge into that cluster.
    merge_targets = (
        scored_terms.groupBy("lead", "choice")
        .count()
        .groupBy("lead")
        .agg(
            F.max(F.struct("count", "choice")).alias("most"),
            F.sum("count").alias("users"),
        )
        .filter(F.col("most.count") >= _SHARED_WORD_THRESHOLD * F.col("users"))
        .select(F.col("lead").alias("choice"), F.col("most.choice").alias("followed"))
    )
    top_words = scored_terms.filter(F.col("lead") == F.col("choice"))
    cluster = F.coalesce("followed", "choice")["word"].alias("cluster")
    return lookup(top_words, merge_targets, ["choice"]).select("note", cluster)


def _assign_topics(terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign a ``topic`` to each note similar enough to the sum of its cluster's other notes."""
    cluster_terms = materialize(terms.join(assignments, "note"))
    sums = materialize(
        cluster_terms.groupBy("cluster", "word").agg(F.sum("weight").alias("total"))
    )
    top_words = top_per_group(
        sums, ["cluster"], [F.round("total", 9).desc(), "word"], LABEL_WORDS
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    )
    clusters = (
        sums.groupBy("cluster")
        .agg(F.sum(F.col("total") ** 2).alias("square"))
        .join(top_words.groupBy("cluster").agg(label.alias("topic")), "cluster")
    )
    dot_products = (
        lookup(cluster_terms, sums, ["cluster", "word"])
        .groupBy("note", "cluster")
        .agg(
            F.sum(F.col("weight") * (F.col("total") - F.col("weight"))).alias("product")
        )
    )
    others_norm = F.sqrt(F.col("square") - 2 * F.col("product") - 1)
    is_similar = (F.col("product") > 0) & (
        F.col("product") >= MIN_MEMBER_SIMILARITY * others_norm
    )
    similar_notes = materialize(
        lookup(dot_products, clusters, ["cluster"]).filter(is_similar)
    )
    themes = (
        similar_notes.groupBy("cluster").count().filter(F.col("count") >= MIN_TEXTS)
    )
    return lookup(similar_notes, themes, ["cluster"], "left_semi").select(
        "note", "topic"
    )
