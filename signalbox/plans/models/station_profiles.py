"""Cluster stations by their hourly distribution of departures."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    from_json,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from signalbox.functions.times import clock_hour, parse_time
from signalbox.operators.relational import literal_rows
from signalbox.plans import views
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed
from signalbox.sources.store import Store

_HOURS = 24

# K-means has converged once at most this fraction of stations would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01

# Squared distances below this are floating-point error between identical profiles.
_PROFILE_TOLERANCE = 1e-24

Centroids = Mapping[int, Sequence[float]]


def station_profile_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 4,
    min_departures: int = 20,
    store: str | None = None,
) -> DataFrame:
    """Cluster stations by their share of departures per hour using k-means.

    Clusters are initialized from each station's peak period and refined iteratively, so no random
    seed is needed. The centroids are published to the store as ``cluster_profiles``.
    """
    profiles = materialize(
        _build_hourly_profiles(open_feed(spark, source), min_departures)
    )
    cluster_no, centroids = _run_kmeans(profiles, _peak_period(clusters), clusters)
    centroids_df = literal_rows(
        spark, centroids.items(), "cluster_no bigint, shares array<double>"
    )
    Store(spark, store).publish(cluster_profiles=centroids_df)
    centroid_distance = _squared_distances(centroids, clusters)[
        col("cluster_no")
    ].alias("squared_distance")
    assigned = profiles.withColumn("cluster_no", cluster_no)
    return assigned.select(
        "station_id", "departure_count", "cluster_no", centroid_distance
    )


def _build_hourly_profiles(feed: Feed, min_departures: int) -> DataFrame:
    hour = clock_hour(parse_time(col("departure_time")))
    stop_counts = (
        feed.table("stop_times").groupBy("stop_id", hour.alias("hour")).count().dropna()
    )
    station_counts = (
        views.with_station(stop_counts, feed)
        .groupBy("station_id", "hour")
        .agg(F.sum("count").alias("count"))
    )
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    hours = sequence(lit(0), lit(_HOURS - 1))
    return (
        station_counts.groupBy("station_id")
        .agg(F.sum("count").alias("departure_count"), counts_by_hour.alias("by_hour"))
        .filter(col("departure_count") >= min_departures)
        .withColumn("counts", transform(hours, lambda h: zeroifnull(col("by_hour")[h])))
        .withColumn(
            "shares", transform("counts", lambda count: count / col("departure_count"))
        )
        .drop("by_hour")
    )


def _peak_period(num_periods: int) -> Column:
    """Return the index of the fixed-length period with the most departures, earliest on ties."""
    period_hours = math.ceil(_HOURS / num_periods)
    starts = range(1, _HOURS + 1, period_hours)
    totals = array(
        *(_array_sum(F.slice("counts", start, period_hours)) for start in starts)
    )
    return array_position(totals, array_max(totals)) - 1


def _run_kmeans(
    profiles: DataFrame, cluster_no: Column, num_clusters: int
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm and return the final cluster assignment and its exact centroids."""
    centroids, _ = _compute_centroids(profiles, cluster_no, cluster_no)
    threshold = 0.0
    while centroids:
        reseeded = _reseed_empty_cluster(profiles, centroids, num_clusters)
        distances = _squared_distances(reseeded, num_clusters)
        nearest = array_position(distances, array_min(distances)) - 1
        next_centroids, reassigned_fraction = _compute_centroids(
            profiles, nearest, cluster_no
        )
        if reassigned_fraction <= threshold and len(reseeded) == len(centroids):
            break
        cluster_no = nearest
        centroids = next_centroids
        threshold = _CONVERGENCE_THRESHOLD
    return cluster_no, centroids


def _compute_centroids(
    profiles: DataFrame, cluster_no: Column, prev_cluster_no: Column
) -> tuple[Centroids, float]:
    """Return the centroids of a cluster assignment and the fraction of stations reassigned."""
    centroid = expr(
        f"array({', '.join(f'avg(shares[{hour}])' for hour in range(_HOURS))})"
    )
    cluster_stats = (
        profiles.select(
            "shares", cluster_no.alias("cluster_no"), prev_cluster_no.alias("previous")
        )
        .groupBy("cluster_no")
        .agg(
            centroid.alias("mean"),
            count_if(col("cluster_no") != col("previous")).alias("moved"),
            F.count("*").alias("stations"),
        )
        .collect()
    )
    num_stations = sum(row.stations for row in cluster_stats)
    reassigned_fraction = sum(row.moved / num_stations for row in cluster_stats)
    return {row.cluster_no: row.mean for row in cluster_stats}, reassigned_fraction


def _reseed_empty_cluster(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed the first empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = [
        cluster_no for cluster_no in range(num_clusters) if cluster_no not in centroids
    ]
    if not empty_clusters:
        return centroids
    with_distance = profiles.withColumn(
        "distance", array_min(_squared_distances(centroids, num_clusters))
    )
    farthest = with_distance.orderBy(desc("distance"), "station_id").first()
    return (
        {**centroids, empty_clusters[0]: farthest.shares}
        if farthest.distance > _PROFILE_TOLERANCE
        else centroids
    )


def _squared_distances(centroids: Centroids, num_clusters: int) -> Column:
    """Return a profile's squared distance to each centroid, with null for empty clusters."""
    centroids_json = json.dumps(
        [centroids.get(cluster_no) for cluster_no in range(num_clusters)]
    )
    return transform(
        from_json(lit(centroids_json), "array<array<double>>"),
        lambda centroid: _array_sum(
            zip_with("shares", centroid, lambda x, y: (x - y) ** 2)
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
