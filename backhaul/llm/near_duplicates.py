"""Group near-duplicate documents using MinHash LSH, verified against the full shingle sets.

1. Compute a fast similarity sketch of each text and split it into bands. Deduplicate identical
   shingle sets.
2. Bucket documents by band. Buckets with the same smallest ``doc_id`` (the ``hub``) merge into a
   *candidate group*. Every candidate pair falls within a group, but pairs are never enumerated.
3. Split each group into blocks of bounded size. A task computes exact similarities within a *tile*
   (here, one block plus the hub) and emits only the edges needed to connect its matches. This
   resolves small groups, and near-identical clusters of any size, in linear time.
4. If a large group still spans multiple connected components, also compare the members outside its
   largest component against the other blocks, so that no edge is missed. If there are many such
   members, as with pages generated from one template, first prune those that cannot have an edge
   using exact bounds on their shared shingle counts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.text import column
from backhaul.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    row_sums,
    row_indices,
    mix64,
)
from backhaul.llm.selection import KeyFilter
from backhaul.llm.texts import (
    Words,
    annotate,
    hash_spans,
    hash_words,
    is_not_space,
    shingle_spans,
    split_words,
    sanitized_text,
)
from backhaul.operators.components import with_connected_components
from backhaul.operators.skew import lookup, salted_lookup
from backhaul.sources.workspace import materialize, materialize_with_count

# Bands are sized so that a pair exactly at the threshold shares none with at most this probability.
MISS_PROBABILITY = 1e-6
BLOCK_WORDS = 1 << 19

_BAND_MATCH_PROBABILITY = 0.27
_MAX_BINS_PER_BAND = 16
# Fixed overhead added to each document's word count, which also bounds the documents per block.
_WORDS_PER_DOCUMENT = 512
_SHINGLES_PER_PRODUCT = 2048
# With up to this many blocks outside the largest component, comparing them all is cheaper than
# counting their shingles to prune them.
_SMALL_GROUP_BLOCKS = 4
_EMPTY_BIN = np.iinfo(np.uint64).max


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words; a shorter text is a single shingle. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least ``percent`` / 100. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and that document is marked ``kept``.

    Null or empty text has no shingles and no edges. Texts are never truncated. Rows with the same
    ``doc_id`` are treated as one document: each gets an output row, and their edges are shared. A
    row with a null ID has no edges and no component, and is kept. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    sketches_df = materialize(_sketch_documents(docs_df, shingle_words, percent))
    valid_df = sketches_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_doc = F.min(F.struct("doc_id", "weight", "bands"))
    canonical_df = materialize(
        valid_df.groupBy("digest")
        .agg(canonical_doc.alias("first"))
        .select("digest", "first.*")
    )
    exact_edges_df = salted_lookup(
        valid_df.select("digest", F.col("doc_id").alias("src")),
        canonical_df.select("digest", F.col("doc_id").alias("dst")),
        ["digest"],
        "inner",
    ).drop("digest")

    groups_df = materialize(_build_candidate_groups(canonical_df, block_words))
    candidates_df = KeyFilter(groups_df.select("doc_id").distinct()).suspects(
        docs_df, docs_df["doc_id"]
    )
    texts_df = (
        materialize(candidates_df.select("doc_id", sanitized_text()))
        .groupBy("doc_id")
        .agg(F.explode(F.collect_set("text")).alias("text"))
    )

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        return (
            tiles_df.join(texts_df, "doc_id")
            .groupBy("hub", "block", "other_block")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, shingle_words, percent),
                "src long, dst long",
            )
        )

    edges_df = exact_edges_df.union(find_edges(_build_hub_tiles(groups_df)))
    components_df = materialize(
        with_connected_components(
            sketches_df.select("doc_id", "n_shingles"), "doc_id", edges_df
        )
    )
    members = _find_unresolved_members(
        groups_df, components_df, texts_df, shingle_words, percent, block_words
    )
    tiles_df, n_tile_rows = materialize_with_count(
        _remaining_tiles(members, block_words)
    )
    if n_tile_rows:
        known_edges_df = components_df.select(
            F.col("doc_id").alias("src"), F.col("component").alias("dst")
        )
        edges_df = known_edges_df.union(find_edges(tiles_df))
        components_df = materialize(
            with_connected_components(
                components_df.drop("component"), "doc_id", edges_df
            )
        )

    min_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return salted_lookup(components_df, min_ids_df, ["component"]).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one unchanged row from each set of near-duplicates.

    Among rows with the same ``doc_id``, keep the one whose text sorts first.
    """
    duplicates_df = materialize(
        group_near_duplicates(docs_df, shingle_words, percent)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    key_filter = KeyFilter(duplicates_df.select("doc_id"))
    with_id_df, null_id_df = (
        docs_df.filter(F.col("doc_id").isNull() == is_null) for is_null in (False, True)
    )
    deduplicated_df = (
        key_filter.suspects(with_id_df, docs_df["doc_id"])
        .select("doc_id", F.struct(*map(column, docs_df.columns)).alias("row"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter(F.col("place") == 1)
        .join(duplicates_df.filter(~F.col("kept")), "doc_id", "left_anti")
    )
    return (
        key_filter.others(with_id_df, docs_df["doc_id"])
        .union(deduplicated_df.select("row.*"))
        .union(null_id_df)
    )


def compute_band_layout(percent: int) -> tuple[int, int]:
    """Return the number of bands and bins per band needed to stay within ``MISS_PROBABILITY``."""
    similarity = min(percent, 99) / 100
    bins_per_band = round(math.log(_BAND_MATCH_PROBABILITY, similarity))
    bins_per_band = min(max(bins_per_band, 1), _MAX_BINS_PER_BAND)
    return (
        math.ceil(math.log(MISS_PROBABILITY, 1 - similarity**bins_per_band)),
        bins_per_band,
    )


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of each set of hashes.

    Each pass hashes every element to a random bin, which keeps the smallest value from the earliest
    pass. After ``n_bins`` passes, each further pass sends all elements to one fixed bin, so no bin
    stays empty. Two sketches agree in a bin with probability equal to their Jaccard similarity, and
    the number of matching bins has the same concentration as with independent hash functions.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    row_ids, n_passes = row_indices(sizes), 0
    while len(elements):
        # Later passes cannot overwrite earlier ones, so batch them for the few small sets left.
        passes = np.arange(
            n_passes, min(n_passes + 1 + n_passes // 2, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (passes + 1) * GOLDEN_GAMMA)
        bin_ids = np.where(
            passes < n_bins, (hashes & 0xFFFFFF) * n_bins >> 24, passes - n_bins
        )
        flat_indices = row_ids * n_bins + bin_ids.view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (passes << 40 | hashes >> 24).ravel(),
        )
        has_empty_bin = (sketches.max(axis=1) == _EMPTY_BIN)[row_ids]
        elements = elements[has_empty_bin]
        row_ids = row_ids[has_empty_bin]
        n_passes = n_passes + len(passes)
    return sketches


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), is_not_space)


def _build_shingle_sets(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    starts, widths, counts = shingle_spans(words.counts, shingle_words)
    hashes = hash_spans(hash_words(words.values), starts, widths)
    row_ids = row_indices(counts)
    for row_hashes in np.split(hashes, np.cumsum(counts)):
        row_hashes.sort()
    is_new = (hashes != np.roll(hashes, 1)) | (np.diff(row_ids, prepend=-1) > 0)
    return hashes[is_new], np.bincount(row_ids[is_new], minlength=len(counts))


def _sketch_documents(
    docs_df: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute each row's shingle count, 128-bit set ``digest``, ``weight`` and LSH ``bands``."""
    n_bands, bins_per_band = compute_band_layout(percent)

    def sketch_batch(texts: pa.Array) -> list:
        words = _tokenize(texts)
        shingles, sizes = _build_shingle_sets(words, shingle_words)
        sketches = compute_similarity_sketches(shingles, sizes, n_bands * bins_per_band)
        bands = mix64(sketches).reshape(-1, bins_per_band).sum(axis=1).view(np.int64)
        digest_parts = [
            row_sums(mix64(x), sizes).view(np.int64) for x in (shingles, ~shingles)
        ]
        return [
            sizes,
            pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
            words.counts + _WORDS_PER_DOCUMENT,
            to_list_array(bands, np.full(len(texts), n_bands)),
        ]

    schema = "n_shingles long, digest struct<high: long, low: long>, weight long, bands array<long>"
    return annotate(docs_df, sketch_batch, schema, ["doc_id"])


def _build_candidate_groups(canonical_df: DataFrame, block_words: int) -> DataFrame:
    """Return one row per ``hub`` and member (hub included), with the group's ``blocks`` count."""
    bands_df = canonical_df.select("doc_id", "weight", F.explode("bands").alias("band"))
    hubs_df = materialize(
        bands_df.groupBy("band")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    members = materialize(
        salted_lookup(bands_df, hubs_df, ["band"], "inner").drop("band").distinct()
    )
    block_counts_df = members.groupBy("hub").agg(_block_count(block_words))
    return lookup(members, block_counts_df, ["hub"], "inner")


def _block_count(block_words: int) -> Column:
    return F.ceil(F.sum(F.least("weight", F.lit(block_words))) / block_words).alias(
        "blocks"
    )


def _assign_block() -> Column:
    return F.pmod(F.xxhash64("hub", "doc_id"), "blocks")


def _build_hub_tiles(groups_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the candidate group's hub into each tile."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        F.array(_assign_block())
    )
    return groups_df.select(
        "hub", "doc_id", F.explode(blocks).alias("block")
    ).withColumn("other_block", F.col("block"))


def _find_unresolved_members(
    groups_df: DataFrame,
    components_df: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    percent: int,
    block_words: int,
) -> DataFrame:
    """Return members of multi-block groups that may have undiscovered edges, with ``component``."""
    labels_df = components_df.select("doc_id", "component").distinct()
    members = materialize(
        groups_df.filter("blocks > 1").drop("blocks").join(labels_df, "doc_id")
    )
    large_groups_df, n_large_groups = materialize_with_count(
        _summarize_split_groups(members, block_words).filter(
            F.col("other_blocks") > _SMALL_GROUP_BLOCKS
        )
    )
    if not n_large_groups:
        return members
    to_prune_df, other_df = (
        lookup(members, large_groups_df, ["hub"], how) for how in ("semi", "anti")
    )
    return materialize(
        other_df.unionByName(
            _filter_link_candidates(to_prune_df, texts_df, shingle_words, percent)
        )
    )


def _summarize_split_groups(members: DataFrame, block_words: int) -> DataFrame:
    """Summarize each candidate group that spans multiple components.

    Return its largest (``main``) component and the block counts for that component and the rest.
    """
    return (
        members.groupBy("hub", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .select(
            "hub",
            F.col("main.component").alias("main"),
            F.ceil(F.col("main.weight") / block_words).alias("main_blocks"),
            F.ceil((F.col("total") - F.col("main.weight")) / block_words).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )


def _filter_link_candidates(
    members: DataFrame, texts_df: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components to have an edge to one.

    In any matching pair, the smaller document meets a stricter bound: it shares enough shingles to
    match a document of its own size. Members that fail this bound therefore cannot match each
    other, so they are all assigned the null component.
    """

    def shingle_batch(batch: pa.Array) -> list:
        shingles, sizes = _build_shingle_sets(_tokenize(batch), shingle_words)
        return [sizes, to_list_array(shingles.view(np.int64), sizes)]

    docs_df = members.select("doc_id", "component").distinct()
    shingle_sets_df = annotate(
        docs_df.join(texts_df, "doc_id"),
        shingle_batch,
        "size long, own array<long>",
        docs_df.columns,
    )
    shingles_df = (
        materialize(shingle_sets_df).withColumn("shingle", F.explode("own")).drop("own")
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_shingles_df = (
        shingles_df.groupBy("shingle").agg(is_shared).filter("is_shared")
    )
    n_shared, size = F.col("n_shared"), F.col("size")
    bounds_df = (
        lookup(shingles_df, shared_shingles_df, ["shingle"], "semi")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"), F.min("size").alias("size"))
        .filter(100 * n_shared >= percent * size)
    )
    meets_strict_bound = 100 * n_shared >= percent * (2 * size - n_shared)
    component = F.when(meets_strict_bound, F.col("component")).alias("component")
    return members.join(bounds_df, "doc_id").select(
        "doc_id", "weight", "hub", component
    )


def _remaining_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Build tiles that compare members outside a group's main component with all its members.

    Blocks outside the main component are numbered from 0 up, and those inside it from -1 down. Each
    tile pairs two different blocks, at least one of which is outside the main component.
    """
    in_main = F.col("component").eqNullSafe(F.col("main"))
    n_blocks = F.when(in_main, F.col("main_blocks")).otherwise(F.col("other_blocks"))
    start_block = F.when(in_main, 0).otherwise(-F.col("main_blocks"))
    return (
        lookup(members, _summarize_split_groups(members, block_words), ["hub"], "inner")
        .withColumn("blocks", n_blocks)
        .withColumn(
            "own", F.when(in_main, -1 - _assign_block()).otherwise(_assign_block())
        )
        .withColumn(
            "partner", F.explode(F.sequence(start_block, F.col("other_blocks") - 1))
        )
        .filter(F.col("own") != F.col("partner"))
        .select(
            "hub",
            "doc_id",
            F.least("own", "partner").alias("block"),
            F.greatest("own", "partner").alias("other_block"),
        )
    )


def _find_tile_edges(tile: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Return edges from each document to the smallest ID in its component within the tile."""
    ids = tile["doc_id"].to_numpy().astype(np.int64)
    overlap, sizes = _count_shared_shingles(
        _tokenize(tile["text"].combine_chunks()), shingle_words
    )
    adjacency = (overlap > 0) & (
        100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    )

    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"src": ids, "dst": min_ids}).filter(ids != min_ids)


def _count_shared_shingles(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise shingle overlap matrix (zero diagonal) and each text's shingle count.

    Shingles are dictionary-encoded rather than hashed, so the counts are exact.
    """
    vocabulary, word_ids = words.numbered()
    starts, widths, counts = shingle_spans(words.counts, shingle_words)
    shingle_ids = np.zeros(len(starts), np.int64)
    n_texts = len(counts)
    for offset in range(shingle_words):
        next_ids = np.where(
            offset < widths, word_ids.take(starts + offset, mode="clip") + 1, 0
        )
        prefixes = pa.array(
            shingle_ids * (len(vocabulary) + 1) + next_ids
        ).dictionary_encode()
        shingle_ids = prefixes.indices.to_numpy().astype(np.int64)
    postings = np.sort(
        pc.unique(shingle_ids * n_texts + row_indices(counts)).to_numpy()
    )
    shingle_ids, row_ids = np.divmod(postings, n_texts)
    sizes = np.bincount(row_ids, minlength=n_texts)

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    row_ids = row_ids[shared_mask]
    col_ids = np.cumsum(is_shared)[shingle_ids[shared_mask]]
    overlap = np.zeros((n_texts, n_texts), np.int64)
    for start_col in range(1, is_shared.sum() + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(col_ids, [start_col, start_col + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros((n_texts, col_ids[chunk][-1] - start_col + 1), np.float32)
        incidence[row_ids[chunk], col_ids[chunk] - start_col] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlap, 0)
    return overlap, sizes
