"""Graph algorithms implemented as iterative joins.

Each runs to convergence, regardless of graph depth. State is checkpointed to shared storage after
every iteration, which truncates lineage and limits recomputation on executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nvl2,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from signalbox.operators.ordered import has_large_group
from signalbox.operators.relational import lookup_join, union_all
from signalbox.scratch import materialize, materialize_with_metric


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve the ``root`` and ``depth`` of each distinct ``node`` by following ``parent`` links.

    ``status`` is ``ok`` if the path reaches a root, ``dangling`` if it references a missing parent,
    and ``loop`` if it enters a cycle. Pointer jumping resolves depth ``d`` in about ``log2(d)``
    iterations. If an iteration resolves no nodes, all remaining paths lead to cycles.
    """
    is_unresolved = col("status").isNull()
    status = col("status")
    paths, unresolved_count = materialize_with_metric(
        parent_links.select(
            "node",
            coalesce("parent", "node").alias("reached"),
            col("parent").isNotNull().cast("bigint").alias("depth"),
            when(col("parent").isNull(), "ok").alias("status"),
        ),
        count_if(is_unresolved),
    )
    while unresolved_count:
        ancestor_paths = paths.select(
            col("node").alias("reached"),
            struct("reached", "depth", "status").alias("ahead"),
        )
        extended_paths = lookup_join(
            paths.filter(is_unresolved), ancestor_paths, "reached", "left"
        ).select(
            "node",
            "ahead.reached",
            (col("depth") + col("ahead.depth")).alias("depth"),
            nvl2("ahead", "ahead.status", lit("dangling")).alias("status"),
        )
        paths, new_unresolved_count = materialize_with_metric(
            paths.filter(~is_unresolved).unionByName(extended_paths),
            count_if(is_unresolved),
        )
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count
    return paths.select(
        "node",
        coalesce(status, lit("loop")).alias("status"),
        when(status == "ok", col("reached")).alias("root"),
        when(status == "ok", col("depth")).alias("depth"),
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, hops_per_merge: int = 4
) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Edges from ``source`` to ``target`` are treated as undirected. Each iteration contracts every
    node into the lowest-hash node within a few hops, shrinking any graph by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    source, target = col("source"), col("target")
    both_directions = stack(lit(2), source, target, target, source).alias(
        "source", "target"
    )
    round_labels = [nodes.select("node", col("node").alias("component"))]
    while True:
        symmetric_edges = (
            edges.filter(source != target).select(both_directions).distinct()
        )
        symmetric_edges, edge_count = materialize_with_metric(
            symmetric_edges, count("*")
        )
        if not edge_count:
            break
        round_labels.append(
            materialize(
                _propagate_min_labels(
                    symmetric_edges, hops_per_merge, seed=len(round_labels)
                )
            )
        )
        edges = _relabel(
            _relabel(symmetric_edges, "source", round_labels[-1]),
            "target",
            round_labels[-1],
        )

    # Compose the mappings in reverse to propagate the final labels back to the original nodes.
    return reduce(
        lambda acc, labels: _relabel(labels, "component", acc), reversed(round_labels)
    )


def compute_min_costs(
    initial_costs: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum ``cost`` of each ``node`` reachable from the nodes in ``initial_costs``.

    ``expand_frontier`` maps nodes and their costs to candidate nodes and costs one step further. It
    receives only the nodes that improved in the previous iteration and must be monotonic: a lower
    input cost must never produce a higher candidate cost.
    """
    best_costs, improved_count = materialize_with_metric(
        initial_costs.withColumn("improved", lit(True)), count("*")
    )
    while improved_count:
        candidates = expand_frontier(
            best_costs.filter("improved").select("node", "cost")
        )
        current_cost = F.min("cost")
        candidate_cost = F.min("offer")
        best_costs, improved_count = materialize_with_metric(
            union_all(
                [best_costs, candidates.select("node", col("cost").alias("offer"))]
            )
            .groupBy("node")
            .agg(
                least(current_cost, candidate_cost).alias("cost"),
                (current_cost.isNull() | (candidate_cost < current_cost)).alias(
                    "improved"
                ),
            ),
            count_if("improved"),
        )
    return best_costs.select("node", "cost")


def shortest_paths(
    initial_costs: DataFrame, edges: DataFrame, hops_per_checkpoint: int = 6
) -> DataFrame:
    """Run :func:`compute_min_costs` on ``source`` to ``target`` edges of non-negative ``length``."""
    # Zero-length self-loops preserve each node's cost between hops.
    nodes = edges.select("target").union(initial_costs.select("node")).distinct()
    self_loops = nodes.withColumns({"source": col("target"), "length": lit(0)})
    send_messages = _make_message_sender(materialize(self_loops.unionByName(edges)))

    def relax_edges(frontier: DataFrame) -> DataFrame:
        for _ in range(hops_per_checkpoint):
            frontier = send_messages(frontier).agg(
                F.min(col("cost") + col("length")).alias("cost")
            )
        return frontier

    return compute_min_costs(initial_costs, relax_edges)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    Edges from ``source`` to ``target`` are followed in proportion to their ``weight``, and dangling
    nodes teleport uniformly. The scores are then proportional to the solution of
    ``mass = 1 + damping * inflow(mass)``, so iterations need no global sum. If an iteration changes
    no mass by more than ``e``, every mass is within a factor ``1 ± e`` of that solution.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    # Self-loops with a null share keep every node in the result and carry its previous mass.
    self_loops = nodes.select("node", "node").toDF("source", "target")
    send_messages = _make_message_sender(
        materialize(union_all([transitions, self_loops]))
    )
    ranks = nodes.withColumn("mass", lit(1 / (1 - damping)))
    share, mass = col("share"), col("mass")

    # Use a tighter threshold because normalization can double the relative error.
    convergence_threshold = tolerance / (2 + tolerance)
    while True:
        for _ in range(checkpoint_interval):
            ranks = send_messages(ranks).agg(
                (1 + zeroifnull(F.sum(share * mass))).alias("mass"),
                F.max(when(share.isNull(), mass)).alias("before"),
            )
        ranks, max_delta = materialize_with_metric(
            ranks, F.max(F.abs(mass - col("before")))
        )
        if not max_delta or max_delta <= convergence_threshold:
            return ranks.select(
                "node", (mass / ranks.agg(F.sum(mass)).scalar()).alias("score")
            )


def _make_message_sender(edges: DataFrame) -> Callable[[DataFrame], GroupedData]:
    """Build a function that sends each ``node``'s row along its edges and groups by target node.

    Every sending node must have an outgoing edge. The join reuses the previous iteration's
    partitioning, so each iteration needs one shuffle, unless a node has too many edges for one
    task and requires a join that can split skewed partitions.
    """
    out_edges = edges.withColumnRenamed("source", "node")
    is_skewed = has_large_group(edges, ["source"])

    def send_messages(df: DataFrame) -> GroupedData:
        messages = (
            lookup_join(out_edges, df, "node")
            if is_skewed
            else df.join(out_edges, "node", "left")
        )
        return messages.groupBy(col("target").alias("node"))

    return send_messages


def _propagate_min_labels(edges: DataFrame, hops: int, seed: int) -> DataFrame:
    """Assign each ``node`` in ``edges`` the lowest-hash node within ``hops`` as its ``component``."""

    def make_hashed_label(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    messages = edges.withColumn("lowest", make_hashed_label("source"))
    for _ in range(hops):
        min_labels = messages.groupBy(col("target").alias("source")).agg(
            F.min(least("lowest", make_hashed_label("target"))).alias("lowest")
        )
        messages = lookup_join(edges, min_labels, "source")
    return min_labels.select(
        col("source").alias("node"), col("lowest.id").alias("component")
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their component labels, keeping unmatched values."""
    joined = lookup_join(
        df,
        labels.select("node", "component").toDF(node_col, "_label"),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
