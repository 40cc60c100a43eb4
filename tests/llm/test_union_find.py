"""Test distributed union-find against a sequential reference implementation."""

import random

from signalbox.llm.union_find import EDGE_SCHEMA, find_components
from signalbox.operators.relational import literal_rows
from tests.llm.support import reference_components


def test_finds_components_of_chain_star_and_random_graphs_over_multiple_rounds(spark):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(n, -(2**63)) for n in range(1_000, 1_200)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *chain_edges[:9],
        (2**63 - 1, 2**63 - 1),
    ]
    nodes = {node for edge in edges for node in edge}

    labels = find_components(
        literal_rows(spark, edges, EDGE_SCHEMA), links_per_task=150
    )
    labels = labels.select("node", "component").collect()

    assert sorted(node for node, _ in labels) == sorted(nodes)
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert (
        actual
        == reference_components(nodes, edges)
        == reference_components(nodes, labels)
    )
