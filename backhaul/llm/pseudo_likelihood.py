"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., ACL 2020).

A small network predicts each masked token from its left and right context. The sum of these
conditional log-probabilities measures how closely a document resembles the corpus. A hierarchical
softmax (frequency class, then token within the class) keeps the probabilities exact and cheap.

Each in-vocabulary token has its own output and embedding. For out-of-vocabulary (OOV) tokens, the
softmax has a third factor: the token's relative frequency among OOV tokens, joined from a count
table that stays in Spark. As context, OOV tokens use hashed embeddings of the full token, its
prefix and its suffix.

Training covers the whole corpus in a few phases of parameter averaging. In each phase, every task
starts from the same weights and trains on its own partition, then Spark averages the results.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.arrays import (
    to_list_array,
    iter_batch_slices,
    row_offsets,
    positions_in_rows,
    row_sums,
    row_indices,
)
from backhaul.llm.texts import (
    Words,
    annotate,
    hash_words,
    is_letter_or_digit,
    is_not_space,
    split_batches,
    split_words,
    sanitized_text,
)
from backhaul.llm.training import Adam
from backhaul.sources.workspace import materialize

VOCABULARY_SIZE = 1 << 14
CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])

_EMBEDDING, _HIDDEN, _CLASSES = 16, 32, 48
_PIECE_ROWS = 1 << 15
_BEGINNING_BYTES = 4
_ENDING_BYTES = 3
# Each document belongs to one phase. Early phases are short so tasks sync before training longer.
_PHASE_BOUNDS = (0, 1, 4, 16)
_CONTEXT_RADIUS = int(np.abs(CONTEXT_OFFSETS).max())
_TOKENS_PER_STEP = 8192
_TOKENS_PER_RUN = 64
_RUNS_SCORED_AT_ONCE = 1024
_TOKENS_PER_TILE, _LOGITS_PER_TILE = 448, 96 << 10
_BITS_PER_NAT = np.float32(1 / np.log(2))
_DENSE_RATE = 0.003
_INPUT_RATE = 0.05
_OUTPUT_RATE = 0.03
# Hidden activations are bounded by tanh, so clipping output weights here prevents softmax overflow.
_MAX_ABS_OUTPUT = 2.0
# Constant bias input for the log priors, large enough to keep their weights within the clip bound.
_PRIOR_INPUT = 32
_COUNT_BATCH_BYTES = 1 << 22
_WEIGHTS_PER_BLOCK = 1024


class Vocabulary(NamedTuple):
    """The most frequent tokens, with ids from 1 in descending count order. Id 0 means OOV.

    ``all_counts`` holds the count ``n`` of every ``token`` in the corpus. It is not sent to tasks.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_other_tokens: int
    all_counts: DataFrame | None = None

    @property
    def edge(self) -> int:
        """The padding id, used for context positions beyond either end of a text."""
        return len(self.counts)

    @property
    def n_piece_rows(self) -> int:
        """The number of subword embeddings after the padding row; 0 if no OOV tokens train them."""
        return _PIECE_ROWS if self.n_other_tokens else 0

    def numbers(self, words: Words) -> np.ndarray:
        return pc.index_in(words.values, self.tokens).fill_null(-1).to_numpy() + 1

    def pieces(self, words: Words, token_ids: np.ndarray) -> np.ndarray:
        """Return the hashed subword ids of the OOV tokens, with shape (subwords, tokens)."""
        oov_tokens = words.values.filter(token_ids == 0)
        if not self.n_piece_rows or not len(oov_tokens):
            return np.empty((0, len(oov_tokens)), np.intp)
        prefixes = pc.binary_slice(oov_tokens, 0, _BEGINNING_BYTES)
        suffixes = pc.binary_slice(pc.binary_reverse(oov_tokens), 0, _ENDING_BYTES)
        hashes = [
            hash_words(part) + salt
            for salt, part in enumerate([oov_tokens, prefixes, suffixes])
        ]
        return (np.stack(hashes) % self.n_piece_rows).astype(np.intp) + self.edge + 1

    def runs(self, words: Words, token_ids: np.ndarray) -> np.ndarray:
        """Concatenate token ids, with padding between texts, and split them into overlapping runs.

        OOV tokens are encoded as -1, -2 and so on, which maps each to its column in ``pieces``.
        """
        token_ids = np.where(token_ids, token_ids, -np.cumsum(token_ids == 0))
        n_runs = (
            1
            + (len(token_ids) + _CONTEXT_RADIUS * len(words.counts)) // _TOKENS_PER_RUN
        )
        padded = np.full(n_runs * _TOKENS_PER_RUN + 2 * _CONTEXT_RADIUS, self.edge)
        padded[
            positions_in_rows(
                words.counts,
                row_offsets(words.counts + _CONTEXT_RADIUS)[:-1] + _CONTEXT_RADIUS,
            )
        ] = token_ids
        return sliding_window_view(padded, _TOKENS_PER_RUN + 2 * _CONTEXT_RADIUS)[
            ::_TOKENS_PER_RUN
        ]


class _MiniBatch(NamedTuple):
    """Runs of token ids flattened into ``line``. ``places`` holds target positions sorted by class.

    ``others`` holds the positions of the OOV tokens, and ``pieces`` holds their subword ids.
    """

    line: np.ndarray
    is_target: np.ndarray
    places: np.ndarray
    others: np.ndarray
    pieces: np.ndarray


class _Softmax(NamedTuple):
    """A softmax over ``outputs`` for a slice of a tile's ``rows``.

    ``odds`` holds unnormalized probabilities with shape (outputs, rows). ``level`` 0 predicts the
    class, and level 1 predicts the token within the class that the rows share.
    """

    level: int
    rows: slice
    outputs: slice
    odds: np.ndarray


class _Tile(NamedTuple):
    """A slice of a mini-batch's ``rows``, small enough for all its arrays to fit in the CPU cache.

    The ``odds`` of its ``softmaxes`` share a contiguous buffer, so one numpy call covers them all.
    ``chosen`` holds the index of each target in that buffer, with shape (levels, rows).
    """

    rows: slice
    softmaxes: list[_Softmax]
    odds: np.ndarray
    chosen: np.ndarray

    @property
    def tokens(self) -> slice:
        """The slice spanning the tile's token-level (level 1) outputs."""
        return slice(self.softmaxes[1].outputs.start, self.softmaxes[-1].outputs.stop)


class WindowNetwork:
    """Context embeddings, a tanh layer and a hierarchical softmax, as views of flat ``weights``.

    ``outputs`` has one row per token, followed by one per class. Its last column is a fixed log
    prior, so the untrained network predicts the unigram distribution of the corpus.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.shares = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
        # Balance classes by total sqrt(frequency) so that frequent tokens land in small classes.
        cum_sqrt_freqs = row_offsets(np.ceil(1e6 * np.sqrt(self.shares)))
        _, self.class_starts, classes, sizes = np.unique_all(
            cum_sqrt_freqs[:-1] * _CLASSES // cum_sqrt_freqs[-1]
        )
        self.class_sizes = sizes
        self.classes = slice(len(classes), len(classes) + len(sizes))
        # Padding gets an extra class, which is never predicted.
        self.class_of = np.append(classes, len(sizes)).astype(np.uint8)

        shapes = [
            (vocabulary.edge + 1 + vocabulary.n_piece_rows, _EMBEDDING),
            (len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
            (self.classes.stop, _HIDDEN + 1),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        if weights is None:
            weights = np.zeros(ends[-1])
            weights[: ends[1]] = np.random.default_rng(0).normal(0, 0.2, ends[1])
        self.weights = weights.astype(np.float32)
        self.embeddings, self.mixer, self.outputs = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends), shapes)
        )
        class_probs = row_sums(self.shares, sizes)
        priors = np.append(self.shares / class_probs[classes], class_probs)
        self.outputs[:, -1] = np.log(priors) / _PRIOR_INPUT
        self._pair_places = np.arange(ends[0] // 2).reshape(-1, _EMBEDDING // 2)

    def __reduce__(self):
        return type(self), (self.vocabulary._replace(all_counts=None), self.weights)

    def log_probabilities(
        self, words: Words, token_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-probability of each token given its context.

        OOV tokens are scored with a count of 1, so the caller must add the log of the true count.
        Pass ``token_ids`` to skip the vocabulary lookup.
        """
        token_ids = self.vocabulary.numbers(words) if token_ids is None else token_ids
        runs = self.vocabulary.runs(words, token_ids)
        subword_ids = self.vocabulary.pieces(words, token_ids)
        batches = np.array_split(runs, -(-len(runs) // _RUNS_SCORED_AT_ONCE))
        return np.concatenate(
            [self._score(self._step(batch, subword_ids)) for batch in batches]
        )

    def learn(self, batches: Iterable[Words]) -> int:
        """Train for one pass over ``batches`` and return the number of tokens processed."""
        optimizer = Adam([self.mixer, self.outputs[self.classes, :-1]])
        n_tokens = 0
        for words in batches:
            token_ids = self.vocabulary.numbers(words)
            runs = self.vocabulary.runs(words, token_ids)
            subword_ids = self.vocabulary.pieces(words, token_ids)
            n_steps = -(-len(runs) * _TOKENS_PER_RUN // _TOKENS_PER_STEP)
            for batch in (
                self._step(runs[step::n_steps], subword_ids) for step in range(n_steps)
            ):
                if len(batch.places):
                    self._descend(batch, optimizer)
                    n_tokens += len(batch.places)
        return n_tokens

    def _step(self, runs: np.ndarray, subword_ids: np.ndarray) -> _MiniBatch:
        """Build a mini-batch. Tokens in a run's overlap margins are context only, not targets."""
        oov_positions = np.flatnonzero(runs < 0)
        subword_ids = subword_ids.take(-1 - runs.take(oov_positions), axis=1)
        runs = np.maximum(runs, 0)
        classes = self.class_of.take(runs)
        pad_class = self.class_of[self.vocabulary.edge]
        classes[:, :_CONTEXT_RADIUS] = classes[:, -_CONTEXT_RADIUS:] = pad_class
        is_target = classes.ravel() != pad_class
        target_positions = classes.argsort(axis=None, kind="stable")[
            : np.count_nonzero(is_target)
        ]
        return _MiniBatch(
            runs.ravel(), is_target, target_positions, oov_positions, subword_ids
        )

    def _score(self, batch: _MiniBatch) -> np.ndarray:
        target_odds, total_odds = np.empty((2, 2, len(batch.places)), np.float32)
        for tile, _, _, normalizers in self._forward(batch):
            target_odds[:, tile.rows] = tile.odds.take(tile.chosen)
            total_odds[:, tile.rows] = normalizers
        # Add one to the OOV count to reserve probability mass for an unseen token.
        log_probs = np.where(batch.line == 0, -np.log(self.vocabulary.counts[0] + 1), 0)
        log_probs[batch.places] += (np.log(target_odds) - np.log(total_odds)).sum(
            axis=0
        )
        return log_probs[batch.is_target]

    def _forward(
        self, batch: _MiniBatch
    ) -> Iterator[tuple[_Tile, np.ndarray, np.ndarray, np.ndarray]]:
        """Fill in each tile's odds and yield (tile, context, hidden, normalizers per level)."""
        vectors = self.embeddings.take(batch.line, axis=0)
        vectors[batch.others] = self.embeddings[0] + self.embeddings.take(
            batch.pieces, 0
        ).sum(axis=0)
        context_positions = np.stack(
            [batch.places + offset for offset in CONTEXT_OFFSETS], axis=1
        )
        ones = np.ones(len(self.outputs), np.float32)
        for tile in self._tiles(batch.line.take(batch.places)):
            context = vectors.take(context_positions[tile.rows], 0).reshape(
                -1, len(self.mixer)
            )
            hidden = np.tanh(context @ self.mixer)
            inputs = np.empty((_HIDDEN + 1, len(hidden)), np.float32)
            inputs[:-1], inputs[-1] = hidden.T, _PRIOR_INPUT
            inputs *= _BITS_PER_NAT
            for _, rows, outputs, odds in tile.softmaxes:
                np.matmul(self.outputs[outputs], inputs[:, rows], out=odds)
            np.exp2(tile.odds, out=tile.odds)
            normalizers = np.empty(tile.chosen.shape, np.float32)
            for level, rows, _, odds in tile.softmaxes:
                ones[: len(odds)].dot(odds, out=normalizers[level, rows])
            yield tile, context, hidden, normalizers

    def _descend(self, batch: _MiniBatch, optimizer: Adam) -> None:
        # Frequent tokens accumulate many gradients per step, so scale down their learning rates.
        counts = np.bincount(batch.line.take(batch.places), minlength=len(self.shares))
        effective_counts = np.maximum(
            counts, _TOKENS_PER_STEP * self.shares, dtype=np.float32
        )
        learning_rates = _OUTPUT_RATE / (1 + effective_counts[:, None])

        grad_mixer = grad_classes = 0
        # The extra last row stays zero and is used for non-target positions.
        grad_rows = np.zeros((len(batch.places) + 1, _HIDDEN), np.float32)
        for tile, context, hidden, normalizers in self._forward(batch):
            grad_hidden, grad_tile_classes, grad_tokens = self._backward(
                tile, hidden, normalizers
            )
            self.outputs[tile.tokens] -= np.multiply(
                grad_tokens, learning_rates[tile.tokens], out=grad_tokens
            )
            _clip_outputs(self.outputs[tile.tokens])
            grad_mixer += context.T @ np.multiply(
                grad_hidden, 1 - hidden**2, out=grad_rows[tile.rows]
            )
            grad_classes += grad_tile_classes
        position_to_row = np.full(len(batch.line), len(batch.places))
        position_to_row[batch.places] = np.arange(len(batch.places))
        self._move_embeddings(batch, grad_rows.take(position_to_row, axis=0))
        optimizer.step([grad_mixer, grad_classes[:, :-1]], _DENSE_RATE)
        _clip_outputs(self.outputs[self.classes])

    def _backward(
        self, tile: _Tile, hidden: np.ndarray, normalizers: np.ndarray
    ) -> list[np.ndarray]:
        """Return gradients for the hidden layer, class outputs and ``tile.tokens`` outputs."""
        np.subtract.at(tile.odds, tile.chosen.ravel(), normalizers.ravel())
        # Apply the softmax normalization to the smaller side of each matrix product.
        scale = np.reciprocal(normalizers).repeat(_HIDDEN).reshape(2, -1, _HIDDEN)
        scaled_hidden = hidden * scale
        grad_hidden = np.empty_like(scale)
        spans = self.classes, tile.tokens
        grad_outputs = [
            np.zeros((span.stop - span.start, _HIDDEN + 1), np.float32)
            for span in spans
        ]
        for level, rows, outputs, errors in tile.softmaxes:
            offset = outputs.start - spans[level].start
            grad_block = grad_outputs[level][offset : offset + len(errors), :-1]
            np.matmul(errors, scaled_hidden[level, rows], out=grad_block)
            np.matmul(
                errors.T, self.outputs[outputs, :-1], out=grad_hidden[level, rows]
            )
        grad_hidden *= scale
        return [np.add(*grad_hidden), *grad_outputs]

    def _move_embeddings(self, batch: _MiniBatch, grad_positions: np.ndarray) -> None:
        """Update each token's embeddings with gradients summed over the windows that contain it."""
        grad_runs = grad_positions.reshape(
            -1, _TOKENS_PER_RUN + 2 * _CONTEXT_RADIUS, _HIDDEN
        )
        mixers = self.mixer.reshape(-1, _EMBEDDING, _HIDDEN).mT.copy()
        updates = np.zeros((len(batch.line), _EMBEDDING), np.float32)
        for offset, mixer in zip(CONTEXT_OFFSETS, mixers):
            grad_context = (grad_runs @ mixer).reshape(updates.shape)[
                _CONTEXT_RADIUS:-_CONTEXT_RADIUS
            ]
            updates[_CONTEXT_RADIUS + offset :][: len(grad_context)] += grad_context
        embedding_ids = np.append(batch.line, batch.pieces)
        updates = np.concatenate(
            [updates, *[updates.take(batch.others, 0)] * len(batch.pieces)]
        )
        update_counts = len(CONTEXT_OFFSETS) * np.bincount(embedding_ids).take(
            embedding_ids
        )
        updates *= -_INPUT_RATE / np.sqrt(update_counts[:, None], dtype=np.float32)
        # View the rows as complex numbers to scatter-add two components at a time.
        table, updates = (
            rows.view(np.complex64).ravel() for rows in (self.embeddings, updates)
        )
        np.add.at(table, self._pair_places.take(embedding_ids, axis=0).ravel(), updates)

    def _tiles(self, targets: np.ndarray) -> Iterator[_Tile]:
        """Split class-sorted targets into tiles, and each tile into single-class blocks."""
        classes = self.class_of.take(targets).astype(np.intp)
        n_classes = len(self.class_sizes)
        first_ids = self.class_starts.take(classes)
        sizes = self.class_sizes.take(classes)
        tiles = list(iter_batch_slices(sizes, _LOGITS_PER_TILE, _TOKENS_PER_TILE))
        starts = np.array([rows.start for rows in tiles], np.intp)
        bounds = np.union1d(starts, classes.searchsorted(np.arange(n_classes + 1)))
        tile_sizes = np.diff(starts, append=len(targets))
        block_sizes = np.diff(bounds)

        cum_sizes = row_offsets(sizes)
        odds_offsets = cum_sizes[:-1] + (
            n_classes * tile_sizes - cum_sizes[starts]
        ).repeat(tile_sizes)
        target_indices = np.stack(
            [
                positions_in_rows(tile_sizes),
                positions_in_rows(block_sizes, odds_offsets[bounds[:-1]]),
            ]
        )
        target_indices[0] += classes * tile_sizes.repeat(tile_sizes)
        target_indices[1] += (targets - first_ids) * block_sizes.repeat(block_sizes)

        block_fields = (
            values[bounds[:-1]].tolist() for values in (first_ids, sizes, odds_offsets)
        )
        blocks = zip(bounds.tolist(), block_sizes.tolist(), *block_fields)
        for rows, n_blocks in zip(
            tiles, np.diff(bounds.searchsorted([*starts, len(targets)]))
        ):
            n_class_odds = n_classes * (rows.stop - rows.start)
            odds = np.empty(
                n_class_odds + cum_sizes[rows.stop] - cum_sizes[rows.start], np.float32
            )
            odds_view = odds[:n_class_odds].reshape(n_classes, -1)
            softmaxes = [_Softmax(0, slice(None), self.classes, odds_view)]
            for start, length, first_id, size, offset in islice(blocks, n_blocks):
                block = slice(start - rows.start, start - rows.start + length)
                odds_view = odds[offset : offset + size * length].reshape(size, length)
                softmaxes.append(
                    _Softmax(1, block, slice(first_id, first_id + size), odds_view)
                )
            yield _Tile(rows, softmaxes, odds, target_indices[:, rows])


def fit_window_network(
    docs: DataFrame, vocabulary_size: int = VOCABULARY_SIZE, epochs: int = 1
) -> WindowNetwork:
    """Build a vocabulary from the ``text`` column and train on all documents for ``epochs`` epochs.

    Only the vocabulary and the averaged weights are collected to the driver. The weights vary
    slightly with the partitioning of the documents.
    """
    texts = docs.select(sanitized_text())
    network = WindowNetwork(build_vocabulary(texts, vocabulary_size))
    bucket = F.pmod(F.xxhash64("text"), _PHASE_BOUNDS[-1])
    for start, stop in list(pairwise(_PHASE_BOUNDS)) * epochs:
        network = _train_phase(network, texts.filter(bucket.between(start, stop - 1)))
    return network


def score_pseudo_likelihood(
    docs: DataFrame, network: WindowNetwork, keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood`` and ``perplexity``, computed over the full text.

    Tokens are lowercased alphanumeric runs and punctuation runs. A null or blank text has no
    tokens, so its log-likelihood is 0 and its perplexity is null. Unseen tokens get a count of 1.

    The new columns replace existing columns of the same name. Columns in ``keep`` (default: all)
    pass through, and are materialized in the shared directory for the join with the token counts.
    Duplicate rows get the same score, up to rounding. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        words = _tokenize(texts)
        token_ids = network.vocabulary.numbers(words)
        log_likelihoods = row_sums(
            network.log_probabilities(words, token_ids), words.counts
        )
        perplexities = np.exp(-log_likelihoods / np.maximum(words.counts, 1))
        oov_counts = _count_words_per_text(words, token_ids == 0)
        return [
            words.counts,
            log_likelihoods,
            pa.array(perplexities, mask=words.counts == 0),
            oov_counts,
        ]

    score_schema = (
        "n_tokens long, log_likelihood double, perplexity double,"
        " _other_tokens array<struct<token: binary, repeats: long>>"
    )
    scored = annotate(docs, score_batch, score_schema, keep)
    all_counts = network.vocabulary.all_counts
    if all_counts is not None:
        scored = _adjust_oov_scores(scored, all_counts)
    return scored.drop("_other_tokens")


def build_vocabulary(texts: DataFrame, size: int) -> Vocabulary:
    """Count tokens exactly and assign ids to the ``size`` most frequent, breaking ties by token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            tokens, counts = pc.value_counts(_tokenize(batch["text"]).values).flatten()
            yield pa.record_batch([tokens.cast(pa.binary()), counts], ["token", "n"])

    counts = materialize(
        texts.mapInArrow(count_tokens, "token binary, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    n_distinct, total = counts.agg(F.count("*"), F.sum("n")).first()
    top_tokens = counts.orderBy(F.desc("n"), "token").limit(size).toArrow()
    top_counts = top_tokens["n"].to_numpy()
    return Vocabulary(
        top_tokens["token"].combine_chunks().cast(pa.large_binary()),
        np.append((total or 0) - top_counts.sum(), top_counts),
        n_distinct - len(top_counts),
        counts,
    )


def _count_words_per_text(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Count the occurrences in each text of every distinct word selected by ``mask``."""
    encoded = words.values.filter(mask).dictionary_encode()
    base = max(len(encoded.dictionary), 1)
    pair_keys = row_indices(words.counts)[mask] * base + encoded.indices.to_numpy()
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    tokens = encoded.dictionary.take(pair_keys % base).cast(pa.binary())
    entries = pa.StructArray.from_arrays(
        [tokens, pa.array(counts)], ["token", "repeats"]
    )
    return to_list_array(
        entries, np.bincount(pair_keys // base, minlength=len(words.counts))
    )


def _adjust_oov_scores(scored: DataFrame, all_counts: DataFrame) -> DataFrame:
    """Rescore the OOV tokens in ``_other_tokens`` with their corpus counts instead of a count of 1.

    The most frequent tokens are never OOV, so the join has no hot keys.
    """
    # Rows may lack a unique key. Materialize the generated ids so both reads see the same values.
    scored = materialize(
        scored.withColumn("_scored_row", F.monotonically_increasing_id())
    )
    adjustments = (
        scored.select("_scored_row", F.inline("_other_tokens"))
        # Skip tokens that occur once, since log(1) = 0.
        .join(all_counts.filter(F.col("n") > 1), "token")
        .groupBy("_scored_row")
        .agg(F.sum(F.col("repeats") * F.log("n")).alias("_count_gain"))
    )
    return (
        scored.join(adjustments, "_scored_row", "left")
        .withColumn(
            "log_likelihood", F.col("log_likelihood") + F.zeroifnull("_count_gain")
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
        .drop("_scored_row", "_count_gain")
    )


def _train_phase(network: WindowNetwork, texts: DataFrame) -> WindowNetwork:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = WindowNetwork(network.vocabulary, network.weights)
        if n_tokens := replica.learn(
            _tokenize(batch["text"]) for batch in split_batches(batches)
        ):
            blocks = np.array_split(
                replica.weights, -(-len(replica.weights) // _WEIGHTS_PER_BLOCK)
            )
            yield _pack_weight_blocks(
                range(len(blocks)), [n_tokens] * len(blocks), blocks
            )

    schema = "block long, seen long, weights binary"
    blocks = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(_average_weights, schema)
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in sorted(blocks.collect())), np.float32
    )
    return WindowNetwork(network.vocabulary, weights) if len(weights) else network


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute token-weighted means with one running sum per block, regardless of the task count."""
    token_counts, sums = {}, {}
    for batch in batches:
        for block_id, n_tokens, weights in zip(*batch.to_pydict().values()):
            token_counts[block_id] = token_counts.get(block_id, 0) + n_tokens
            values = np.frombuffer(weights, np.float32).astype(float)
            sums[block_id] = sums.get(block_id, 0) + n_tokens * values
    if sums:
        yield _pack_weight_blocks(
            sums,
            token_counts.values(),
            [sums[block_id] / token_counts[block_id] for block_id in sums],
        )


def _pack_weight_blocks(
    block_ids: Iterable, token_counts: Iterable, weights: Iterable
) -> pa.RecordBatch:
    packed = [block.astype(np.float32).tobytes() for block in weights]
    return pa.record_batch(
        [list(block_ids), list(token_counts), packed], ["block", "seen", "weights"]
    )


def _clip_outputs(outputs: np.ndarray) -> None:
    # Checking the bound is much cheaper than clipping, and weights rarely exceed it.
    if np.abs(outputs).max() > _MAX_ABS_OUTPUT:
        outputs.clip(-_MAX_ABS_OUTPUT, _MAX_ABS_OUTPUT, out=outputs)


def _tokenize(texts: pa.Array) -> Words:
    def classify_bytes(data: np.ndarray) -> np.ndarray:
        return is_not_space(data).view(np.uint8) + is_letter_or_digit(data)

    return split_words(pc.utf8_lower(texts), classify_bytes)
