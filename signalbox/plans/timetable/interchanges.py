"""Wait times for transfers between routes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    stack,
    try_divide,
    when,
    xxhash64,
)

from signalbox.defaults import CHANGE_SECONDS
from signalbox.functions.times import HOUR
from signalbox.operators.calendars import as_masks
from signalbox.operators.ordered import next_row, previous_row
from signalbox.operators.timelines import Timelines, summarize_timelines
from signalbox.plans import views
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed


def interchange_waits(
    spark: SparkSession,
    source: Source,
    *,
    min_wait: int = CHANGE_SECONDS,
    max_wait: int = HOUR,
) -> DataFrame:
    """Measure how long arriving passengers wait at each station for a train on another route.

    Each arrival is matched to the first such departure on its service day within the wait limits.
    No pairwise join is needed: the match is either the next departure or, if that is on the
    arrival's own route, the first subsequent departure on a different route.
    """
    feed = open_feed(spark, source)
    visits = _salt_skewed_stations(
        _station_visits(feed, min_wait), views.find_skewed_keys(feed, "station_id")
    )
    group_cols = ["station_id", "salt"]
    # Repartition before splitting into two events so each visit is shuffled as a single row.
    events = _visit_events(visits.repartition(*group_cols, "period"))

    def match_connections(timelines: Timelines) -> list[np.ndarray]:
        times, routes, is_departure = (
            timelines.columns[name] for name in ("second", "route", "departs")
        )
        departure_idx = np.flatnonzero(is_departure)
        route_change_idx = departure_idx[1:][np.diff(routes[departure_idx]) != 0]

        # Append a sentinel event, outside every timeline, to represent "no further departure".
        sentinel_idx = len(times)
        padded_timelines, padded_times, padded_routes = (
            np.append(v, -1) for v in (timelines.number, times, routes)
        )

        next_idx = np.append(departure_idx, sentinel_idx)[np.cumsum(is_departure)]
        next_change_pos = np.searchsorted(route_change_idx, next_idx, "right")
        other_route_idx = np.append(route_change_idx, sentinel_idx)[next_change_pos]
        match_idx = np.where(
            padded_routes[next_idx] != routes, next_idx, other_route_idx
        )

        wait = padded_times[match_idx] - times + min_wait
        is_connected = (
            ~is_departure
            & (padded_timelines[match_idx] == timelines.number)
            & (wait <= max_wait)
        )
        return [
            timelines.reduce(np.add, values)
            for values in (~is_departure, is_connected, wait * is_connected)
        ]

    daily = summarize_timelines(
        events,
        group_cols,
        ["second", "departs"],
        match_connections,
        ["arrivals", "connected", "waited"],
    )
    return (
        daily.filter(col("arrivals") > 0)
        .groupBy("station_id")
        .agg(
            F.sum("arrivals").alias("arrival_count"),
            F.sum("connected").alias("connected_count"),
            try_divide(F.sum("waited"), F.sum("connected")).alias("mean_wait_seconds"),
        )
    )


def _station_visits(feed: Feed, min_wait: int) -> DataFrame:
    """Return calls with their earliest transfer time (``ready``) and departure time (``leaves``).

    Routes are only compared within a station, so a 64-bit hash of ``route_id`` is sufficient.
    """
    calls = feed.along_trips(
        views.calls(feed),
        previous=previous_row("stop_sequence"),
        next=next_row("stop_sequence"),
    )
    trips = views.active_trips(feed, "route_id").dropna(subset="route_id")
    visits = feed.join_trips(calls, trips).select(
        when(col("previous").isNotNull(), col("arrival") + min_wait).alias("ready"),
        when(col("next").isNotNull(), col("departure")).alias("leaves"),
        *("route_id", "calendar", "stop_id"),
    )
    route_hash = xxhash64("route_id").alias("route")
    station_visits = views.with_station(visits, feed)
    return station_visits.select(
        "station_id", route_hash, "ready", "leaves", inline("calendar")
    )


def _visit_events(visits: DataFrame) -> DataFrame:
    """Unpivot visits into arrival and departure events, dropping those with a null ``second``."""
    stacked = stack(lit(2), lit(False), "ready", lit(True), "leaves")
    events = visits.select("*", stacked.alias("departs", "second")).drop(
        "ready", "leaves"
    )
    return events.dropna(subset="second")


def _salt_skewed_stations(
    visits: DataFrame, skewed_stations: DataFrame | None
) -> DataFrame:
    """Add a ``salt`` column that distributes a skewed station's arrivals across several tasks.

    Departures must be replicated to every salt. Keeping at most two per second, on different
    routes, gives the same waits, so the replicated data stays bounded as traffic grows.
    """
    if skewed_stations is None:
        return visits.withColumn("salt", lit(0))
    joined = (
        materialize(visits)
        .join(skewed_stations, "station_id", "left")
        .fillna({"tasks": 1})
    )
    is_skewed = col("tasks") > 1
    salt = pmod(xxhash64(*visits.columns), "tasks")

    def get_min_max_routes(timelines: Timelines) -> list[np.ndarray]:
        return [
            timelines.reduce(ufunc, timelines.columns["route"])
            for ufunc in (np.minimum, np.maximum)
        ]

    group_cols = ["station_id", "tasks", "leaves"]
    departures = (
        joined.filter(is_skewed).drop("ready").dropna(subset="leaves").distinct()
    )
    to_replicate = as_masks(
        summarize_timelines(
            departures, group_cols, [], get_min_max_routes, ["low", "high"]
        )
    )
    unreplicated = joined.withColumn("leaves", when(~is_skewed, col("leaves")))
    return (
        to_replicate.withColumn("route", explode(array_distinct(array("low", "high"))))
        .withColumn("ready", lit(None).cast("bigint"))
        .select(
            *visits.columns, explode(sequence(lit(0), col("tasks") - 1)).alias("salt")
        )
        .unionByName(unreplicated.select(*visits.columns, salt.alias("salt")))
    )
