"""Timetable views shared across jobs: calls, legs, stations and service days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    min_by,
    struct,
)

from signalbox.functions.geo import valid_position
from signalbox.functions.times import parse_time
from signalbox.operators.calendars import service_day_masks
from signalbox.operators.ordered import next_row
from signalbox.operators.relational import lookup_join, with_prefix
from signalbox.operators.timelines import find_skewed_places
from signalbox.sources.feed import Feed

# Codes from the GTFS Schedule specification.
NO_PICKUP = NO_DROP_OFF = 1
AMENITY_UNKNOWN, AMENITY_YES, AMENITY_NO = 0, 1, 2
LOCATION_STOP, LOCATION_STATION = 0, 1
TRANSFER_TIMED = 1
TRANSFER_IMPOSSIBLE = 3
TRANSFER_STAY_SEATED = 4


def calls(feed: Feed) -> DataFrame:
    """Return calls (clean ``stop_times`` rows) with parsed times and boarding flags.

    ``arrival`` and ``departure`` are seconds into the service day, or null if the time is invalid.
    ``can_board`` and ``can_alight`` are true unless the feed disallows pickup or drop-off.
    """
    return feed.stop_times_by_trip().withColumns(
        {
            "arrival": parse_time(col("arrival_time")),
            "departure": parse_time(col("departure_time")),
            "can_board": ~col("pickup_type").eqNullSafe(NO_PICKUP),
            "can_alight": ~col("drop_off_type").eqNullSafe(NO_DROP_OFF),
        }
    )


def non_terminal_calls(feed: Feed) -> DataFrame:
    """Return all calls except the last one of each trip."""
    calls_with_next = feed.along_trips(calls(feed), _next=next_row("stop_sequence"))
    return calls_with_next.filter(col("_next").isNotNull()).drop("_next")


def legs(feed: Feed) -> DataFrame:
    """Return one row per pair of consecutive calls in a trip, with the first's ``stop_sequence``.

    ``run_seconds`` is null unless both times are valid, and may be zero or negative.
    """
    next_call = next_row("stop_id", "arrival", "shape_dist_traveled")
    calls_with_next = feed.along_trips(calls(feed), next=next_call)
    return calls_with_next.filter(col("next").isNotNull()).select(
        "trip_id",
        "stop_sequence",
        col("stop_id").alias("from_stop_id"),
        col("next.stop_id").alias("to_stop_id"),
        (col("next.arrival") - col("departure")).alias("run_seconds"),
        (col("next.shape_dist_traveled") - col("shape_dist_traveled")).alias(
            "track_km"
        ),
    )


def trip_spans(feed: Feed) -> DataFrame:
    """Aggregate calls by trip id into a call count, endpoints, start and end times and distance.

    The endpoints are the calls with the lowest and highest ``stop_sequence``. Their missing values
    are not filled from other calls.
    """

    def first_call_value(column: str) -> Column:
        return min_by(column, "stop_sequence")

    def last_call_value(column: str) -> Column:
        return max_by(column, "stop_sequence")

    return (
        feed.stop_times_by_trip()
        .groupBy("trip_id")
        .agg(
            count("*").alias("call_count"),
            first_call_value("stop_id").alias("origin_stop_id"),
            last_call_value("stop_id").alias("final_stop_id"),
            parse_time(first_call_value("departure_time")).alias("start_seconds"),
            parse_time(last_call_value("arrival_time")).alias("end_seconds"),
            (
                last_call_value("shape_dist_traveled")
                - first_call_value("shape_dist_traveled")
            ).alias("distance_km"),
        )
    )


def stops(feed: Feed) -> DataFrame:
    """Return stops with a validated ``position`` and a ``station_id`` (parent id, else own id)."""
    return feed.records("stops").withColumns(
        {
            "station_id": coalesce("parent_station", "stop_id"),
            "position": valid_position(col("stop_lat"), col("stop_lon")),
        }
    )


def child_stops(feed: Feed) -> DataFrame:
    """Return stops whose parent exists in ``stops``, with the parent station's id and name."""
    stops_df = feed.records("stops")
    children = stops_df.select(
        "stop_id", "platform_code", col("parent_station").alias("station_id")
    )
    parents = stops_df.select(
        col("stop_id").alias("station_id"), col("stop_name").alias("station_name")
    )
    return lookup_join(children, parents, "station_id").select(
        *children.columns, "station_name"
    )


def platforms(feed: Feed) -> DataFrame:
    """Return the child stops that have a platform code."""
    return child_stops(feed).filter(col("platform_code").isNotNull())


def with_station(
    rows: DataFrame, feed: Feed, prefix: str = "", how: str = "inner"
) -> DataFrame:
    """Add ``<prefix>station_id`` by joining on ``<prefix>stop_id``. Unknown stops have no match."""
    stations = with_prefix(stops(feed).select("stop_id", "station_id"), prefix)
    return lookup_join(rows, stations, f"{prefix}stop_id", how)


def filter_interstation_links(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add station ids to stop-to-stop rows and keep those that link two different stations."""
    links = with_station(with_station(rows, feed, "from_"), feed, "to_")
    return links.filter(col("from_station_id") != col("to_station_id"))


def find_skewed_keys(feed: Feed, key_column: str) -> DataFrame | None:
    """Return ``stop_id`` or ``station_id`` values with too many calls for one task, or ``None``."""
    stop_times = feed.raw("stop_times")
    counts = stop_times.groupBy("stop_id").count()
    if key_column != "stop_id":
        counts = (
            with_station(counts, feed)
            .groupBy(key_column)
            .agg(F.sum("count").alias("count"))
        )
    return find_skewed_places(counts, at_most=stop_times.count())


def with_route_columns(
    rows: DataFrame, feed: Feed, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given ``routes`` columns by joining on ``route_id``."""
    return lookup_join(
        rows, feed.records("routes").select("route_id", *columns), "route_id", how
    )


def service_days(feed: Feed) -> DataFrame:
    """Return each service's active days as ``service_id``, ``period`` and a ``days`` bitmask."""
    return service_day_masks(feed.records("calendar"), feed.records("calendar_dates"))


def explode_service_periods(rows: DataFrame, feed: Feed) -> DataFrame:
    """Expand each row to one row per active service ``period``, with its ``days`` bitmask."""
    return lookup_join(rows, service_days(feed), "service_id")


def active_trips(feed: Feed, *columns: str) -> DataFrame:
    """Return trips that run on at least one day, with the given columns and a ``calendar``.

    ``calendar`` is an array of ``(period, days)`` structs. Joining calls to this view gives them
    their service days without a shuffle on ``service_id``.
    """
    calendar = collect_list(struct("period", "days")).alias("calendar")
    calendars = service_days(feed).groupBy("service_id").agg(calendar)
    trips = lookup_join(feed.records("trips"), calendars, "service_id")
    return trips.select("trip_id", *columns, "calendar")
