"""Route similarity based on shared stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalbox.operators.similarity import find_similar_sets
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed


def approx_similar_routes(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.6,
    min_stations: int = 3,
) -> DataFrame:
    """Find pairs of routes that could be merged or substituted for each other.

    Pairs are scored by the Jaccard similarity of their station sets. Prefix filtering compares only
    routes that share one of their rarest stations. Unlike MinHash, it has no false negatives.
    """
    feed = open_feed(spark, source)
    route_stops = feed.with_trip(feed.stop_times_by_trip(), "route_id").select(
        "route_id", "stop_id"
    )
    route_stations = views.with_station(route_stops.dropna().distinct(), feed).select(
        "route_id", "station_id"
    )
    pairs = find_similar_sets(
        route_stations.distinct().toDF("id", "item"), min_similarity, min_stations
    )
    return pairs.toDF("route_a", "route_b", "shared_stations", "similarity")
