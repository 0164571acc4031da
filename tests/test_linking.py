"""Test connected components, edit-distance edges and Jaccard similarity against brute force."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from backhaul.frames import create_literal_df
from backhaul.operators.components import with_connected_components
from backhaul.operators.one_edit import find_one_edit_edges
from backhaul.operators.set_overlap import find_overlap_edges


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletion_positions = range(len(longer)) if len(longer) - len(shorter) == 1 else []
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in deletion_positions
    )


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(301, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    edges += [(250, 250), (1, 0), (0, 1)]
    edges_df = create_literal_df(spark, edges, "src bigint, dst bigint")
    components = defaultdict(set)
    for node, component in with_connected_components(
        spark.range(1000), "id", edges_df
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == reference_connected_components(
        range(1000), edges
    )
    assert all(label in members for label, members in components.items())


def test_one_edit_edges_are_valid_and_match_brute_force_components(spark):
    rng = random.Random(1)
    alphabet = "ab\u00e9\U0001f4e6"
    texts = {"a", "b", "a" * 30, "a" * 31, "a" * 33}
    for length in [*range(3, 40), 5_000]:
        text = "".join(rng.choices(alphabet, k=length))
        texts.add(text)
        for pos in (
            0,
            rng.randrange(length),
            rng.randrange(length),
            length - 1,
            length,
        ):
            inserted = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 1, 2])))
            texts.add(text[:pos] + inserted + text[pos + rng.choice([0, 1, 1, 2]) :])
    texts = sorted(texts)
    df = create_literal_df(spark, enumerate(texts), "id bigint, text string")
    edges = find_one_edit_edges(df, "id", "text").collect()

    ids = range(len(texts))
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, expected_edges
    )


def collect_overlap_edges(spark, sets: list[set[int]], threshold: Fraction) -> list:
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = create_literal_df(spark, members, "set_id bigint, item int")
    edges = find_overlap_edges(df, threshold).collect()

    ids = range(len(sets))
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, expected_edges
    )
    return edges


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_overlap_components_are_exact_with_high_frequency_items(spark, threshold):
    rng = random.Random(2)
    sets = [set(rng.sample(range(16), rng.randrange(1, 11))) for _ in range(120)]
    jaccard_80_pair = [set(range(100, 104)), set(range(100, 105))]
    jaccard_79_pair = [set(range(200, 279)), set(range(200, 300))]
    collect_overlap_edges(spark, sets + jaccard_80_pair + jaccard_79_pair, threshold)


def test_connects_large_near_duplicate_cluster_without_all_pairs_comparison(spark):
    near_duplicates = [{*range(30), 1000 + n} for n in range(300)]
    edges = collect_overlap_edges(
        spark, near_duplicates + [{1, 2}] * 200, Fraction(4, 5)
    )
    assert len(edges) <= 5 * 500
