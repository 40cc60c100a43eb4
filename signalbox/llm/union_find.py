"""Distributed union-find over edges between 64-bit node ids.

Each task runs union-find in memory on a bounded subset of the edges. When tasks assign a node to
different roots, those roots are connected to form a much smaller graph for the next round. Roots
are re-randomized every round, so any graph, including a long chain, shrinks by a constant factor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from signalbox.llm.arrays import splitmix64
from signalbox.llm.tasks import coalesce_batches, checkpoint_and_count
from signalbox.operators.relational import lookup_join

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 250_000


def find_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each edge endpoint as ``node``, with a representative member as its ``component``.

    Edges are partitioned by ``node``, so put high-degree nodes in ``other`` to avoid skew.
    """
    edges, edge_count = checkpoint_and_count(edges.select("node", "other"))
    round_labels = []
    while edge_count > links_per_task:
        partitioned = edges.repartition(ceil(edge_count / links_per_task), "node")
        # Sort so that a retried task processes the same batches of edges.
        node_roots = _find_local_components(
            partitioned.sortWithinPartitions("node", "other"),
            links_per_task,
            len(round_labels),
        )
        node_roots, _ = checkpoint_and_count(
            node_roots.groupBy("node").agg(collect_set("component").alias("roots"))
        )
        round_labels.append(
            node_roots.select("node", array_min("roots").alias("component"))
        )
        root_edges = node_roots.select(explode("roots"), array_min("roots")).toDF(
            "node", "other"
        )
        edges, edge_count = checkpoint_and_count(
            root_edges.filter(col("node") != col("other")).distinct()
        )
    round_labels.append(
        checkpoint_and_count(
            _find_local_components(edges.coalesce(1), links_per_task, len(round_labels))
        )[0]
    )
    return reduce(lambda acc, labels: relabel(labels, acc), reversed(round_labels))


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component ``labels``, keeping unmatched values."""
    mapping = labels.select("node", "component").toDF("component", "_merged")
    joined = lookup_join(df, mapping, "component", "left")
    return joined.withColumn("component", coalesce("_merged", "component")).drop(
        "_merged"
    )


def spanning_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return a forest with the same connectivity as the input, with one edge per non-root node."""
    nodes, roots = _find_roots(sources, targets, seed=0)
    is_leaf = nodes != roots
    return pa.record_batch([nodes[is_leaf], roots[is_leaf]], ["node", "other"])


def _find_local_components(
    edges: DataFrame, links_per_task: int, seed: int
) -> DataFrame:
    union_find = partial(_union_find_batches, at_once=2 * links_per_task, seed=seed)
    return edges.mapInArrow(union_find, "node long, component long")


def _union_find_batches(
    batches: Iterable[pa.RecordBatch], at_once: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, at_once):
        nodes_and_roots = _find_roots(
            edges["node"].to_numpy(), edges["other"].to_numpy(), seed
        )
        yield pa.record_batch(list(nodes_and_roots), ["node", "component"])


def _find_roots(
    sources: np.ndarray, targets: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots; a root has its component's lowest seeded hash."""
    endpoints = np.concatenate([sources, targets])
    _, first_indices, ranks = np.unique(
        splitmix64(endpoints ^ seed), return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], ranks.reshape(2, len(sources))
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]
