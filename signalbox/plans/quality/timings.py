"""Quality checks for malformed, out-of-order, implausible or missing stop times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    try_divide,
    when,
)

from signalbox.functions.geo import distance_m
from signalbox.functions.numbers import floor_div
from signalbox.operators.ordered import (
    last_known,
    max_before,
    next_known,
    next_row,
    row_index,
    previous_row,
)
from signalbox.operators.relational import lookup_join, with_prefix
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed

_KMH_PER_METRE_PER_SECOND = 3.6


def trip_time_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag calls whose times are malformed, missing at a trip's endpoints or out of order.

    Returns one row per call and issue. Valid calls are omitted.
    """
    feed = open_feed(spark, source)
    arrival = col("arrival")
    departure = col("departure")
    calls = feed.along_trips(
        views.calls(feed),
        previous=previous_row("stop_sequence"),
        next=next_row("stop_sequence"),
        latest_so_far=max_before(greatest(arrival, departure)),
    )
    malformed_arrival = col("arrival_time").isNotNull() & arrival.isNull()
    malformed_departure = col("departure_time").isNotNull() & departure.isNull()
    is_first = col("previous").isNull()
    is_last = col("next").isNull()
    checks = {
        "malformed_time": malformed_arrival | malformed_departure,
        "untimed_end": (is_first & departure.isNull()) | (is_last & arrival.isNull()),
        "departs_before_arrival": departure < arrival,
        "runs_backwards": least(arrival, departure) < col("latest_so_far"),
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    return calls.select(
        "trip_id", "stop_sequence", explode(issues).alias("issue")
    ).dropna()


def implausible_speeds(
    spark: SparkSession, source: Source, *, max_kmh: float = 250.0
) -> DataFrame:
    """Find legs whose straight-line speed exceeds ``max_kmh``.

    Such a leg has an incorrect stop position or time.
    """
    feed = open_feed(spark, source)
    positions = views.stops(feed).select("stop_id", "position").dropna()
    legs = views.legs(feed).filter(col("run_seconds") > 0)
    for prefix in ("from_", "to_"):
        legs = lookup_join(legs, with_prefix(positions, prefix), f"{prefix}stop_id")
    return (
        legs.select(
            "trip_id",
            "stop_sequence",
            "from_stop_id",
            "to_stop_id",
            "run_seconds",
            distance_m(col("from_position"), col("to_position")).alias("distance_m"),
        )
        .withColumn(
            "speed_kmh",
            try_divide("distance_m", "run_seconds") * _KMH_PER_METRE_PER_SECOND,
        )
        .filter(col("speed_kmh") > max_kmh)
    )


def interpolate_call_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return one time per call, linearly interpolating missing times by position in the trip.

    Uses the departure time, falling back to the arrival time. Calls before the first or after the
    last timed call of their trip remain unknown.
    """
    feed = open_feed(spark, source)
    known_time = coalesce("departure", "arrival")
    known_point = when(
        known_time.isNotNull(), struct("position", known_time.alias("seconds"))
    )
    indexed = feed.along_trips(views.calls(feed), position=row_index())
    calls = feed.along_trips(
        indexed, before=last_known(known_point), after=next_known(known_point)
    )

    before, after = col("before"), col("after")
    interpolated_time = before["seconds"] + floor_div(
        (after["seconds"] - before["seconds"]) * (col("position") - before["position"]),
        after["position"] - before["position"],
    )
    time_source = (
        when(known_time.isNotNull(), "given")
        .when(interpolated_time.isNotNull(), "interpolated")
        .otherwise("unknown")
    )
    return calls.select(
        "trip_id",
        "stop_sequence",
        coalesce(known_time, interpolated_time).alias("time_seconds"),
        time_source.alias("time_source"),
    )
