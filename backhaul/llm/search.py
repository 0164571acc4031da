"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards of bounded size, each with its own inverted index, and the
queries into blocks; a task searches one shard for one block. It traverses a query's posting lists
in descending order of score upper bound, until the remaining bounds sum to less than the current
k-th best score. The remaining terms are non-essential: they are only probed for rows that can still
reach the top k. The per-shard results are then merged. Weights are signed integers, so ties are
exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.text import column
from backhaul.llm.arrays import row_offsets, positions_in_rows, row_sums, row_indices

SHARD_POSTINGS = 1 << 20
BLOCK_POSTINGS = 1 << 18

_MAX_SCORE = 2**60
_EXCLUDED_SCORE = -(2**62)
_CANDIDATES_PER_RESULT = 8


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Convert dense float vectors to ``id`` and ``weights``, a map from index to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = column(vector_col).cast("array<double>")
    entries = F.transform(
        values, lambda value, index: F.struct(index, F.floor(value * scale))
    )
    return vectors.filter(
        F.forall(values, lambda value: F.abs(value) < math.inf)
    ).select(column(id_col).alias("id"), F.map_from_entries(entries).alias("weights"))


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_postings: int = SHARD_POSTINGS,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an integer ``id`` and ``weights``, a map from terms (strings or numbers) to
    integers; other columns are ignored. A row that shares no term with a query scores 0 and is
    still ranked. Ties go to the smaller id. With ``exclude_own``, rows with the query's id are
    excluded.

    Rows with a null id or map are dropped, and null weights are treated as 0. Duplicate corpus rows
    are ranked separately; queries are deduplicated. If either input is empty, so is the result.
    """
    corpus_rows = _to_postings(corpus)
    query_rows = _to_postings(queries).distinct()
    n_shards = _count_partitions(corpus_rows, shard_postings)
    n_blocks = _count_partitions(query_rows, block_postings)
    hash_cols = ["id", "terms", "weights"]
    # Salt with the partition id to spread duplicate rows. Unlike rand(), it is stable on retry.
    corpus_rows = corpus_rows.withColumns(
        {
            "shard": F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_shards),
            "block": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))),
        }
    )
    query_rows = query_rows.withColumns(
        {
            "query": F.xxhash64(*hash_cols),
            "block": F.pmod(F.hash(*hash_cols), n_blocks),
            "shard": F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))),
        }
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(shard, block, k, exclude_own)

    candidates = (
        corpus_rows.groupBy("shard", "block")
        .cogroup(query_rows.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, query long, id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
    ).filter(F.col("rank") <= k)


class ShardIndex:
    """Forward and inverted indexes over the rows of one shard."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.row_sizes = pc.list_value_length(rows["terms"]).to_numpy()
        self.row_starts = row_offsets(self.row_sizes)
        encoded = rows["terms"].combine_chunks().flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.row_terms = encoded.indices.to_numpy()
        self.row_weights = rows["weights"].combine_chunks().flatten().to_numpy()

        term_order = np.argsort(self.row_terms, kind="stable")
        self.list_rows = row_indices(self.row_sizes)[term_order]
        self.list_weights = self.row_weights[term_order]
        self.list_starts = row_offsets(np.bincount(self.row_terms))
        self.highest = np.maximum.reduceat(self.list_weights, self.list_starts[:-1])
        self.lowest = np.minimum.reduceat(self.list_weights, self.list_starts[:-1])
        self.largest_weight = np.abs(self.row_weights.astype(float)).max(initial=0)

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows; ``terms`` are vocabulary indices."""
        if np.abs(weights.astype(float)).sum() * self.largest_weight >= _MAX_SCORE:
            raise OverflowError("The weights are too large for 64-bit scores")
        bounds = np.maximum(
            weights * self.highest[terms], weights * self.lowest[terms]
        ).clip(0)
        order = np.argsort(-bounds)
        terms, weights = terms[order], weights[order]
        remaining_bounds = bounds.sum() - row_offsets(bounds[order])

        scores = np.where(self.ids == excluded_id, _EXCLUDED_SCORE, 0)
        threshold, n_essential = -_MAX_SCORE, 0
        while n_essential < len(terms) and remaining_bounds[n_essential] >= threshold:
            self._traverse(terms[n_essential], weights[n_essential], scores)
            n_essential += 1
            if n_essential.bit_count() == 1:
                threshold = max(
                    threshold, self._score_leaders(scores, terms, weights, k)
                )

        rows = np.flatnonzero(scores >= threshold - remaining_bounds[n_essential])
        scores = scores[rows]
        for i in range(n_essential, len(terms)):
            scores += weights[i] * self._probe(terms[i], rows)
            candidates = np.flatnonzero(scores >= threshold - remaining_bounds[i + 1])
            rows = rows[candidates]
            scores = scores[candidates]
        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _posting_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(self.list_starts[term], self.list_starts[term + 1])
        return self.list_rows[postings], self.list_weights[postings]

    def _traverse(self, term: int, weight: int, scores: np.ndarray) -> None:
        """Add a term's contribution to the score of every row in its posting list."""
        posting_rows, weights = self._posting_list(term)
        scores[posting_rows if len(posting_rows) < len(scores) else ...] += (
            weight * weights
        )

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Look up a term's weight in the given rows, returning 0 where it is absent."""
        posting_rows, weights = self._posting_list(term)
        if len(posting_rows) == len(self.ids):
            return weights[rows]
        positions = np.searchsorted(posting_rows[:-1], rows)
        return np.where(posting_rows[positions] == rows, weights[positions], 0)

    def _score_leaders(
        self, partial_scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the current top rows."""
        n_candidates = min(_CANDIDATES_PER_RESULT * k, len(partial_scores))
        candidates = np.argpartition(partial_scores, -n_candidates)[-n_candidates:]
        candidates = candidates[partial_scores[candidates] > -_MAX_SCORE]
        if len(candidates) < k:
            return -_MAX_SCORE
        entries = positions_in_rows(
            self.row_sizes[candidates], self.row_starts[candidates]
        )
        row_terms = self.row_terms[entries]
        term_order = np.argsort(terms)
        positions = term_order[np.searchsorted(terms[term_order][:-1], row_terms)]
        products = np.where(
            terms[positions] == row_terms,
            weights[positions] * self.row_weights[entries],
            0,
        )
        return int(np.sort(row_sums(products, self.row_sizes[candidates]))[-k])


def _search_block(
    shard: pa.Table, block: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        index = ShardIndex(shard)
        starts = row_offsets(pc.list_value_length(block["terms"]).to_numpy())
        terms = pc.index_in(block["terms"].combine_chunks().flatten(), index.vocabulary)
        terms = terms.fill_null(-1).to_numpy()
        weights = block["weights"].combine_chunks().flatten().to_numpy()
        queries = zip(
            block["id"].to_pylist(), block["query"].to_pylist(), starts, starts[1:]
        )
        for query_id, query_hash, start, stop in queries:
            matched = start + np.flatnonzero(terms[start:stop] >= 0)
            hits = index.search(
                terms[matched], weights[matched], k, query_id if exclude_own else None
            )
            results.append(np.stack(np.broadcast_arrays(query_id, query_hash, *hits)))
    return pa.table(
        list(np.hstack(results)), names=["query_id", "query", "id", "score"]
    )


def _to_postings(rows: DataFrame) -> DataFrame:
    weights = F.transform(
        F.map_values("weights"), lambda weight: F.coalesce(weight, F.lit(0))
    )
    return rows.dropna(subset=["id", "weights"]).select(
        F.col("id").cast("long"),
        F.map_keys("weights").alias("terms"),
        weights.cast("array<long>").alias("weights"),
    )


def _count_partitions(rows: DataFrame, postings_per_partition: int) -> int:
    n_postings = rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return math.ceil(n_postings / postings_per_partition)
