"""Tests for graph algorithms against reference results, on graphs that need multiple iterations."""

import random

import numpy as np
import pytest

from signalbox.limits import MAX_GROUP_ROWS
from signalbox.operators import graphs
from signalbox.operators.relational import literal_rows
from signalbox.plans.network import station_rank
from tests.support.compare import query_duckdb, assert_same_rows, collect_rows


def test_resolve_roots_handles_deep_chain_dangling_branch_and_cycle(spark):
    chain = [(n, n - 1 if n else None) for n in range(40)]
    dangling = [(n, n - 1) for n in range(101, 110)]
    cycle = [(200, 206), *((n, n - 1) for n in range(201, 212))]
    edges_df = literal_rows(spark, chain + dangling + cycle, "node int, parent int")
    assert_same_rows(
        graphs.resolve_roots(edges_df),
        [(node, "ok", 0, node) for node, _ in chain]
        + [(node, "dangling", None, None) for node, _ in dangling]
        + [(node, "loop", None, None) for node, _ in cycle],
    )


def test_connected_components_handles_long_path_star_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(149)]
        + [(n, 150) for n in range(150, 200)]
        + [(200, 200)]
    )
    labels_df = graphs.connected_components(
        spark.range(202).toDF("node"),
        literal_rows(spark, edges, "source bigint, target bigint"),
    )
    components = {}
    for node, component in sorted(collect_rows(labels_df.select("node", "component"))):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [
        list(range(150)),
        list(range(150, 200)),
        [200],
        [201],
    ]


@pytest.mark.parametrize("most_links_per_task", [1, 100])
def test_shortest_paths_minimize_cost_not_hop_count(
    spark, settings, most_links_per_task
):
    settings({MAX_GROUP_ROWS: most_links_per_task})
    rng = random.Random(3)
    edges = [(n, n + 1, rng.randint(0, 2)) for n in range(20)]
    edges += [
        (rng.randrange(25), rng.randrange(25), rng.randint(15, 60)) for _ in range(40)
    ]
    min_costs = {0: 0}
    for _ in range(25):
        for source, target, length in edges:
            if source in min_costs:
                min_costs[target] = min(
                    min_costs.get(target, np.inf), min_costs[source] + length
                )

    result_df = graphs.shortest_paths(
        literal_rows(spark, [(0, 0)], "node int, cost int"),
        literal_rows(spark, edges, "source int, target int, length int"),
    )
    assert dict(collect_rows(result_df)) == min_costs


def test_station_rank_is_within_one_percent_of_exact_pagerank(spark, awkward):
    stations = [
        row[0]
        for row in query_duckdb(awkward, "SELECT DISTINCT station_id FROM calls")
        if row[0]
    ]
    weights = np.zeros((len(stations), len(stations)))
    edges_sql = """
        SELECT from_station_id, to_station_id, count(*) FROM legs
        WHERE from_station_id <> to_station_id GROUP BY ALL
    """
    for source, target, leg_count in query_duckdb(awkward, edges_sql):
        weights[stations.index(source), stations.index(target)] = leg_count
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(stations), 0.15 / len(stations))
    exact = np.linalg.solve(
        np.eye(len(stations)) - 0.85 * transition_matrix.T, teleport_probs
    )

    scores = dict(collect_rows(station_rank(spark, awkward)))
    assert scores == pytest.approx(dict(zip(stations, exact)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)
