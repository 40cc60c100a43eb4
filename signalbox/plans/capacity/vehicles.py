"""Peak vehicle requirements and layovers between consecutive trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalbox.operators.intervals import daily_overlaps
from signalbox.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    next_row,
)
from signalbox.operators.timelines import find_skewed_places
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed


def peak_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrent trips per agency and calendar date.

    The peak is a lower bound on fleet size. A trip that crosses midnight counts on both dates.
    """
    feed = open_feed(spark, source)
    spans = views.trip_spans(feed).withColumnsRenamed(
        {"start_seconds": "start", "end_seconds": "end"}
    )
    trips = feed.with_trip(
        spans.filter(col("end") > col("start")), "route_id", "service_id"
    )
    agency_trips = views.with_route_columns(trips, feed, "agency_id").filter(
        col("agency_id").isNotNull()
    )
    raw_trips = feed.raw("trips")
    trip_counts = (
        views.with_route_columns(raw_trips, feed, "agency_id")
        .groupBy("agency_id")
        .count()
    )
    skewed_keys = find_skewed_places(trip_counts, at_most=raw_trips.count())
    return daily_overlaps(
        views.explode_service_periods(agency_trips, feed), "agency_id", skewed_keys
    ).select(
        "agency_id",
        col("date").alias("calendar_date"),
        col("active").alias("active_runs"),
        col("peak").alias("peak_runs"),
        col("peak_from").alias("peak_seconds"),
    )


def block_layovers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the layover between consecutive trips with the same block and service.

    A negative layover means the trips overlap. A change of station implies a deadhead move.
    """
    feed = open_feed(spark, source)
    block_key = ["block_id", "service_id"]
    timed_spans = views.trip_spans(feed).dropna(subset=["start_seconds", "end_seconds"])
    trips = feed.with_trip(timed_spans, *block_key).dropna(subset=block_key)
    for prefix in ("origin_", "final_"):
        trips = views.with_station(trips, feed, prefix, "left")
    trips_with_next = with_running_aggregates(
        trips,
        block_key,
        ["start_seconds", "trip_id"],
        sliced=has_large_group(feed.keyed("trips").dropna(subset=block_key), block_key),
        next=next_row("trip_id", "start_seconds", "origin_station_id"),
    )
    return trips_with_next.filter(col("next").isNotNull()).select(
        "trip_id",
        *block_key,
        col("next.trip_id").alias("next_trip_id"),
        (col("next.start_seconds") - col("end_seconds")).alias("layover_seconds"),
        (col("final_station_id") == col("next.origin_station_id")).alias(
            "same_station"
        ),
    )
