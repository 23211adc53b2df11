"""Tests for connected components, centrality and set similarity against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from claimloom.operators.centrality import SharedGroupGraph
from claimloom.operators.components import connected_components
from tests.compare import to_multiset
from tests.made_up import table


def group_pairs(pairs) -> dict:
    members_by_key = defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            members_by_key[key].add(member)
    return members_by_key


def test_connected_components_with_long_chain_large_group_and_isolated_nodes(spark):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    chain = [
        (node, f"link {n}") for n in range(299) for node in shuffled_nodes[n : n + 2]
    ]
    large_group = [(node, "crowd") for node in range(1000, 1500)]
    edge_cases = [
        (2000, None),
        (2001, None),
        (2002, "alone"),
        (2002, "alone"),
        (None, "pair"),
        (2003, "pair"),
    ]
    actual = connected_components(
        table(spark, "node int, group", chain + large_group + edge_cases),
        ["node"],
        ["group"],
    ).collect()

    components = defaultdict(list)
    for row in actual:
        components[row.component].append(row.node)
    expected = [range(300), range(1000, 1500), [2000], [2001], [2002], [None, 2003]]
    assert len(actual) == sum(map(len, expected))
    assert set(map(frozenset, components.values())) == set(map(frozenset, expected))


def assert_ranks_match_reference(actual: dict, memberships) -> None:
    """Assert that ``actual``, a mapping of node to (degree, PageRank score), matches a dense reference solution."""
    groups = group_pairs((group, node) for node, group in memberships)
    node_index = {node: n for n, node in enumerate(set().union(*groups.values()))}
    weights = np.zeros((len(node_index), len(node_index)))
    for members in groups.values():
        for a, b in permutations(members, 2):
            weights[node_index[a], node_index[b]] += 1
    transition_matrix = np.where(
        weights.any(axis=0), weights / weights.sum(axis=0).clip(1), 1 / len(node_index)
    )
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    assert actual == {
        node: (np.count_nonzero(weights[n]), pytest.approx(scores[n], rel=1e-8))
        for node, n in node_index.items()
    }


def test_centrality_with_small_and_overlapping_large_groups(spark):
    rng = random.Random(2)
    small_memberships = [
        (rng.randrange(120), group)
        for group in range(60)
        for _ in range(rng.randint(1, 4))
    ]
    large_memberships = [(node, 100) for node in range(50)] + [
        (node, 101) for node in range(30, 70)
    ]
    memberships = (
        small_memberships
        + large_memberships
        + [(500, 500), (501, 501), (502, 501), (None, 1), (503, None)]
    )
    graph = SharedGroupGraph.of(
        table(spark, "id int, club int", memberships), "id", "club"
    )

    assert graph.n_large_groups == 2
    assert graph.edges.count() <= 3 * len(small_memberships)
    actual = graph.degrees().join(graph.page_rank(), "node").collect()
    assert_ranks_match_reference(
        {node: (degree, score) for node, degree, score in actual}, memberships
    )


def assert_top_k_pairs_correct(
    actual, memberships, threshold: float, k: int, min_size: int
) -> None:
    sets = {
        set_id: items
        for set_id, items in group_pairs(memberships).items()
        if len(items) >= min_size
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in permutations(sets, 2))
    scored_pairs = (
        (a, b, n, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps if n
    )
    eligible_pairs = to_multiset(pair for pair in scored_pairs if pair[3] >= threshold)
    actual_pairs = to_multiset(actual)
    assert eligible_pairs and actual_pairs <= eligible_pairs
    eligible_counts = Counter(pair[0] for pair in eligible_pairs)
    assert Counter(pair[0] for pair in actual_pairs) == {
        set_id: min(n, k) for set_id, n in eligible_counts.items()
    }
