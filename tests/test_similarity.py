"""Joins that prune candidates return exactly the same pairs as a brute-force comparison."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import struct

from signalbox.functions.geo import EARTH_RADIUS_M
from signalbox.operators.relational import salted_join, literal_rows
from signalbox.operators.similarity import find_pairs_within_distance, find_similar_sets
from signalbox.plans.estimates import approx_similar_routes
from tests.support.compare import query_duckdb, assert_same_rows, collect_rows


def brute_force_similar_pairs(sets, threshold):
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        if (jaccard := intersection_size / len(sets[a] | sets[b])) >= threshold:
            yield a, b, intersection_size, jaccard


def to_unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def test_salted_join_returns_each_pair_once_for_skewed_key(spark):
    rows = [(key, n) for n, key in enumerate(["hot"] * 11 + ["rare", "rare", None])]
    left_df, right_df = (
        literal_rows(spark, rows, f"key string, {name} int") for name in "ab"
    )
    expected = [
        (key, a, b)
        for key, a in rows
        for right_key, b in rows
        if key and key == right_key
    ]
    assert_same_rows(salted_join(left_df, right_df, ["key"], rows_per_lane=3), expected)


def test_finds_nearby_pairs_at_poles_and_across_antimeridian(spark):
    rng = random.Random(5)
    points = [
        (rng.choice([-1, 1]) * rng.uniform(89.995, 90), rng.uniform(-180, 180))
        for _ in range(60)
    ]
    points += [
        (rng.uniform(0, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
        for _ in range(60)
    ]
    points += points[:3]
    distances = {
        (a, b): 2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(*p), to_unit_vector(*q)) / 2.0000000001)
        for (a, p), (b, q) in combinations(enumerate(points), 2)
    }

    points_df = literal_rows(
        spark, ((n, *p) for n, p in enumerate(points)), "id int, lat double, lon double"
    )
    result_df = find_pairs_within_distance(
        points_df.select("id", struct("lat", "lon").alias("position")), 400
    )
    expected = {
        pair: distance_m for pair, distance_m in distances.items() if distance_m <= 400
    }
    assert result_df.count() == len(expected) > 100
    assert {row[:2]: row[2] for row in collect_rows(result_df)} == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_find_similar_sets_handles_duplicates_and_item_common_to_all_sets(
    spark, threshold
):
    rng = random.Random(9)
    sets = {n: {0, *rng.sample(range(12), rng.randint(0, 9))} for n in range(60)}
    sets |= {100 + n: sets[n % 4] for n in range(10)}
    members_df = literal_rows(
        spark, ((n, item) for n in sets for item in sets[n]), "id int, item int"
    )
    assert_same_rows(
        find_similar_sets(members_df, threshold),
        brute_force_similar_pairs(sets, threshold),
    )


def test_similar_routes_match_brute_force(spark, folder):
    query = """
        SELECT route_id, list(DISTINCT station_id) FROM calls JOIN clean_trips USING (trip_id)
        WHERE route_id IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
    """
    stations_by_route = {
        route: set(stations)
        for route, stations in query_duckdb(folder, query)
        if len(stations) >= 3
    }
    assert_same_rows(
        approx_similar_routes(spark, folder),
        brute_force_similar_pairs(stations_by_route, 0.6),
    )
