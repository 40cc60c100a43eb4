"""Shortest paths from a hub station by number of rides, running time and arrival time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalbox.defaults import CENTRAL_STATION_ID, CHANGE_SECONDS, PLANNING_DATE
from signalbox.functions.fingerprints import set_fingerprint
from signalbox.functions.times import HOUR
from signalbox.operators.graphs import compute_min_costs, shortest_paths
from signalbox.operators.ordered import with_running_aggregates, min_before, row_index
from signalbox.operators.relational import lookup_join, union_all
from signalbox.plans import views
from signalbox.plans.network.station_graph import station_calls, station_graph
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed


def fewest_rides_from_hub(
    spark: SparkSession, source: Source, *, hub: str = CENTRAL_STATION_ID
) -> DataFrame:
    """Return the minimum number of rides from the hub to each station, or null if unreachable.

    Scheduled times are ignored. Each iteration boards every trip at its first call at a frontier
    station, which avoids enumerating all station pairs that a trip connects.
    """
    calls = _distinct_trip_patterns(open_feed(spark, source))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = (
            lookup_join(calls.filter("can_board"), frontier, "node")
            .groupBy("trip_id")
            .agg(
                F.min("position").alias("boarded_at"), (F.min("cost") + 1).alias("cost")
            )
        )
        alightings = lookup_join(
            calls.filter("can_alight"), materialize(boardings), "trip_id"
        )
        return alightings.filter(col("position") > col("boarded_at"))

    stations = calls.select("node").distinct()
    ride_counts = compute_min_costs(_initial_frontier(calls, hub, 0), expand_frontier)
    return stations.join(ride_counts, "node", "left").toDF("station_id", "rides")


def shortest_ride_times(
    spark: SparkSession, source: Source, *, hub: str = CENTRAL_STATION_ID
) -> DataFrame:
    """Find the minimum running time to each reachable station, excluding dwell and wait times."""
    graph = station_graph(open_feed(spark, source))
    weighted_edges = graph.edges.select(
        "source", "target", col("seconds").alias("length")
    ).dropna()
    ride_times = shortest_paths(_initial_frontier(graph.nodes, hub, 0), weighted_edges)
    return ride_times.toDF("station_id", "ride_seconds")


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    hub: str = CENTRAL_STATION_ID,
    service_date: datetime.date = PLANNING_DATE,
    start_seconds: int = 7 * HOUR,
    change_seconds: int = CHANGE_SECONDS,
) -> DataFrame:
    """Find the earliest arrival time at each station reachable from the hub on one service day.

    Allows unlimited transfers within a station, but no walking between stations.
    """
    feed = open_feed(spark, source)
    calls = materialize(
        station_calls(feed, service_date).withColumnRenamed("station_id", "node")
    )

    # A station's cost is the earliest time a passenger can board there.
    def expand_frontier(frontier: DataFrame) -> DataFrame:
        is_boardable = col("can_board") & (col("departure") >= col("cost"))
        boardings = (
            lookup_join(calls, frontier, "node").filter(is_boardable).drop("arrival")
        )
        boarded_trips = boardings.select("trip_id").distinct()
        alightings = lookup_join(
            calls.filter("can_alight"), boarded_trips, "trip_id", "left_semi"
        )
        # Within a call, the alighting row sorts before the boarding row as its departure is null.
        trip_events = with_running_aggregates(
            union_all([alightings.drop("departure"), boardings]),
            ["trip_id"],
            ["stop_sequence", "departure"],
            sliced=feed.has_long_trips,
            boarded=min_before(col("departure")),
        )
        alightings = trip_events.filter(col("arrival") >= col("boarded"))
        return alightings.withColumn("cost", col("arrival") + change_seconds)

    ready_times = compute_min_costs(
        _initial_frontier(calls, hub, start_seconds), expand_frontier
    )
    return ready_times.filter(col("node") != hub).select(
        col("node").alias("station_id"),
        (col("cost") - change_seconds).alias("arrival_seconds"),
    )


def _distinct_trip_patterns(feed: Feed) -> DataFrame:
    """Return the calls of one trip per distinct stop pattern, with the station as ``node``.

    Most trips share a pattern, so they are deduplicated before the station lookup.
    """
    pattern_cols = ["position", "stop_id", "can_board", "can_alight"]
    indexed_calls = feed.along_trips(views.calls(feed), position=row_index())
    calls = materialize(
        feed.with_short_trip_ids(indexed_calls.select("trip_id", *pattern_cols))
    )
    itineraries = calls.groupBy("trip_id").agg(
        set_fingerprint(*pattern_cols).alias("itinerary")
    )
    representative_trips = materialize(
        itineraries.groupBy("itinerary")
        .agg(F.min("trip_id").alias("trip_id"))
        .select("trip_id")
    )
    pattern_calls = views.with_station(
        lookup_join(calls, representative_trips, "trip_id", "left_semi"), feed
    )
    return materialize(
        pattern_calls.withColumnRenamed("station_id", "node").drop("stop_id")
    )


def _initial_frontier(df: DataFrame, node: str, cost: int) -> DataFrame:
    """Return the start node with its initial cost, or no rows if it is not in ``df``."""
    start_df = df.select("node").filter(col("node") == node).distinct()
    return start_df.withColumn("cost", lit(cost).cast("bigint"))
