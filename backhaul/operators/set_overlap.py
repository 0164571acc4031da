"""Exact set similarity join that connects sets whose Jaccard similarity meets a threshold.

Three steps avoid an all-pairs comparison:

1. Identical sets are deduplicated by fingerprint, keeping one representative.
2. With items ordered from rare to common, the overlap of two sets is bounded by the number of
   items either has from their first shared item onward (prefix and positional filtering; Xiao,
   Wang, Lin and Yu, WWW 2008). Only a set's rarest few items therefore generate candidates, and
   an item that occurs in most sets adds no cost.
3. The sets in each such item's posting list are compared with a few pivots, which are then removed
   from the list. Sets that are already connected are skipped, so a large group of near-duplicates
   is resolved in one pass. Other lists continue with new pivots until nothing is left to connect.
   No pair is compared twice.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.frames import union_all
from backhaul.functions.fingerprints import multiset_fingerprint
from backhaul.operators.components import build_star_edges, with_connected_components
from backhaul.operators.ranking import top_per_group
from backhaul.operators.skew import fan_out, lookup, salted_lookup
from backhaul.sources.workspace import materialize

_INITIAL_PIVOTS = 4
_MAX_PIVOTS_PER_PASS = 256

# Items of equal frequency are hashed into this many ranks, so that a prefix can end among them.
_RANKS_PER_FREQUENCY = 32


def find_overlap_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges to connect all sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has distinct, non-null rows of ``set_id`` and ``item``, and is read several times.
    """
    sets = materialize(
        members.groupBy("set_id").agg(multiset_fingerprint("item").alias("content"))
    )
    duplicate_edges = materialize(build_star_edges(sets, "content", "set_id"))
    duplicate_ids = duplicate_edges.select(F.col("src").alias("set_id"))
    deduplicated = salted_lookup(members, duplicate_ids, ["set_id"], "left_anti")
    frequencies = deduplicated.groupBy("item").count().filter(F.col("count") > 1)
    shared = materialize(lookup(deduplicated, frequencies, ["item"], "inner"))

    sizes = sets.select("set_id", F.col("content.n_rows").alias("size"))
    postings = materialize(
        _build_prefix_index(shared, sizes, threshold).withColumn(
            "group", F.col("set_id")
        )
    )
    edges = [duplicate_edges]
    compared = []
    n_pivots = _INITIAL_PIVOTS
    while not postings.isEmpty():
        eligible = postings.filter("can_lead")
        pivots = top_per_group(
            eligible, ["item"], [F.xxhash64("set_id"), "set_id"], n_pivots
        )
        compared.append(
            materialize(
                _exclude_compared_pairs(
                    _build_pivot_pairs(postings, pivots, threshold), compared
                )
            )
        )
        new_edges = materialize(_similar(compared[-1], shared, threshold))
        edges.append(new_edges)
        postings = _filter_unresolved_lists(
            lookup(postings, pivots, ["item", "set_id"], "left_anti")
        )
        if not postings.isEmpty():
            postings = _filter_unresolved_lists(
                _merge_linked_groups(postings, new_edges)
            )
        n_pivots = min(4 * n_pivots, _MAX_PIVOTS_PER_PASS)
    return union_all(edges)


def _meets_ratio_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return _meets_ratio_threshold(overlap, size_a + size_b - overlap, threshold)


def _build_prefix_index(
    shared: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Index each set's prefix: its rarest items, as long as enough are ``left`` for a match.

    The smaller of two similar sets also has enough items left to match a set of its own size. Only
    such sets are eligible as pivots (``can_lead``). The window runs over a set's counts per rank
    rather than its items, so it stays cheap for very large sets.
    """
    ranked = shared.withColumn(
        "rank",
        F.col("count") * _RANKS_PER_FREQUENCY
        + F.pmod(F.hash("item"), _RANKS_PER_FREQUENCY),
    )
    remaining, size = F.col("left"), F.col("size")
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("rank"))
    prefix_ranks = (
        ranked.groupBy("set_id", "rank")
        .count()
        .join(sizes, "set_id")
        .withColumn("left", F.sum("count").over(suffix_window))
        .filter(_meets_ratio_threshold(remaining, size, threshold))
    )
    is_pivot_eligible = _meets_jaccard_threshold(
        remaining, size, size, threshold
    ).alias("can_lead")
    prefix_items = lookup(ranked, prefix_ranks, ["set_id", "rank"], "inner")
    return prefix_items.select("item", "set_id", size, remaining, is_pivot_eligible)


def _build_pivot_pairs(
    postings: DataFrame, pivots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair sets with their posting lists' pivots, unless connected or too few items remain."""
    entry = F.struct("size", "set_id", "group")
    pivots = pivots.select(
        "item", entry.alias("pivot"), F.col("left").alias("pivot_left")
    )
    max_overlap = F.least("left", "pivot_left")
    return (
        lookup(postings, pivots, ["item"], "inner")
        .filter(F.col("group") != F.col("pivot.group"))
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("pivot.size"), threshold
            )
        )
        .select(
            F.least(entry, "pivot").alias("small"),
            F.greatest(entry, "pivot").alias("large"),
        )
        .distinct()
    )


def _exclude_compared_pairs(pairs: DataFrame, compared: list[DataFrame]) -> DataFrame:
    """Drop pairs that an earlier pass already compared through another item."""
    if not compared:
        return pairs
    ids = F.array("small.set_id", "large.set_id")
    return pairs.join(
        union_all(compared).select(ids.alias("ids")), ids == F.col("ids"), "left_anti"
    )


def _similar(pairs: DataFrame, shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between the groups of candidate pairs that meet the Jaccard threshold."""
    items = shared.select("set_id", "item")
    return (
        fan_out(items, pairs.withColumn("set_id", F.col("small.set_id")), "set_id")
        .withColumn("set_id", F.col("large.set_id"))
        .join(items, ["set_id", "item"], "left_semi")
        .groupBy("small", "large")
        .count()
        .filter(
            _meets_jaccard_threshold(
                F.col("count"), F.col("small.size"), F.col("large.size"), threshold
            )
        )
        .select(F.col("small.group").alias("src"), F.col("large.group").alias("dst"))
    )


def _filter_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Keep posting lists that still have an eligible pivot and are not yet fully connected."""
    is_unresolved = F.max("can_lead") & (F.min("group") != F.max("group"))
    unresolved_items = (
        postings.groupBy("item").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return materialize(lookup(postings, unresolved_items, ["item"], "left_semi"))


def _merge_linked_groups(postings: DataFrame, edges: DataFrame) -> DataFrame:
    merged = with_connected_components(postings, "group", edges)
    return merged.drop("group").withColumnRenamed("component", "group")
