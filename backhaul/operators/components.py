"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass every node merges into the neighbour with the smallest hash, or stays if its own is
smaller. A fresh hash per pass removes a constant share of the nodes whatever the graph's shape,
so a chain of n nodes takes O(log n) passes, each over fewer edges than the one before. The first
passes go by the nodes' own order instead, which collapses a star around its smallest node at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.operators.skew import lookup, salted_lookup
from backhaul.sources.workspace import materialize, materialize_with_count

_ORDERED_PASSES = 2


def build_star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Connect the nodes of each group through its smallest: one edge per member, not per pair."""
    # Few groups have two nodes. Once their size is known, the members may need no second shuffle.
    hubs = materialize(
        members.groupBy(group)
        .agg(F.min(node).alias("dst"), F.max(node).alias("_largest"))
        .filter(F.col("dst") != F.col("_largest"))
        .drop("_largest")
    )
    spokes = salted_lookup(
        members.select(group, F.col(node).alias("src")), hubs, [group], "inner"
    )
    return spokes.filter(F.col("src") != F.col("dst")).select("src", "dst")


def with_connected_components(
    nodes: DataFrame, node: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, a label that two nodes share exactly if edges connect them.

    ``edges`` has the columns ``src`` and ``dst``, which refer to the column ``node``; direction,
    loops and repeats do not matter. The label is one of the component's nodes, though no
    particular one.
    """
    merges = []
    edges, n_edges = materialize_with_count(_deduplicate_edges(edges))
    while n_edges:
        merges.append(materialize(_choose_leaders(edges, seed=len(merges))))
        merged = _replace_with_leaders(
            _replace_with_leaders(edges, "src", merges[-1]), "dst", merges[-1]
        )
        edges, n_edges = materialize_with_count(_deduplicate_edges(merged))

    labelled = nodes.withColumn("component", F.col(node))
    if not merges:
        return labelled
    # Resolving the merges from last to first joins each pass only to the smaller ones after it.
    leaders = merges.pop()
    while merges:
        leaders = _replace_with_leaders(merges.pop(), "leader", leaders)
    return _replace_with_leaders(labelled, "component", leaders)


def with_component_aggregates(
    nodes: DataFrame, node: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Give every node's row the ``aggregates`` over the rows of its component."""
    labelled = materialize(with_connected_components(nodes, node, edges))
    components = labelled.groupBy("component").agg(*aggregates)
    return lookup(labelled, components, ["component"]).drop("component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, without loops."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def ranked(end: str) -> Column:
        draw = F.lit(0) if seed < _ORDERED_PASSES else F.xxhash64(F.lit(seed), end)
        return F.struct(draw.alias("draw"), F.col(end).alias("node"))

    src, dst = ranked("src"), ranked("dst")
    ends = edges.select(
        F.explode(F.array("src", "dst")).alias("member"),
        F.least(src, dst).alias("best"),
    )
    return ends.groupBy("member").agg(F.min("best")["node"].alias("leader"))


def _replace_with_leaders(rows: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in column ``name`` by their leaders, where they have one."""
    table = leaders.select(
        F.col("member").alias(name), F.col("leader").alias("_leader")
    )
    return (
        lookup(rows, table, [name])
        .withColumn(name, F.coalesce("_leader", name))
        .drop("_leader")
    )
