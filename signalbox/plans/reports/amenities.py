"""Reports on wheelchair accessibility and bicycle carriage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullif,
)

from signalbox.functions.numbers import percent
from signalbox.functions.text import contains_none, default_if_empty
from signalbox.operators.relational import lookup_join, top_k
from signalbox.plans import views
from signalbox.plans.views import AMENITY_NO, AMENITY_UNKNOWN, AMENITY_YES
from signalbox.sources.feed import Feed, Source, open_feed

AMENITIES = ("wheelchair_accessible", "bikes_allowed")

# Placeholders shown in reports for missing route names.
MISSING_NAME_LABELS = {
    "route_short_name": "(no_short_name)",
    "route_long_name": "(no_long_name)",
}


def amenity_code(amenity: str) -> Column:
    """Return a trip's amenity code, treating null as unknown."""
    return coalesce(amenity, lit(AMENITY_UNKNOWN))


def amenity_coverage(
    spark: SparkSession,
    source: Source,
    *,
    exclude: str = "bus",
    more_than: int = 5,
    k: int = 15,
) -> DataFrame:
    """Report wheelchair and bicycle coverage for the routes with the most trips.

    Routes are skipped if either name contains ``exclude`` (buses by default). The two per-amenity
    percentages sum the raw codes, so a "no" (2) counts double and they can exceed 100. For the share
    of trips that guarantee an amenity, see ``either_amenity_pct`` and :func:`lowest_amenity_routes`.
    """
    routes = amenity_coverage_by_route_id(
        spark, source, exclude=exclude, more_than=more_than, k=k
    )
    return routes.drop("route_id")


def amenity_coverage_by_route_id(
    spark: SparkSession,
    source: Source,
    *,
    exclude: str = "bus",
    more_than: int = 5,
    k: int = 15,
) -> DataFrame:
    """Return the :func:`amenity_coverage` rows, including the ``route_id`` tie-breaker."""
    feed = open_feed(spark, source)
    per_route = (
        feed.table("trips")
        .groupBy("route_id")
        .agg(
            count("trip_id").alias("total_trips"),
            *(
                F.sum(amenity_code(name).cast("decimal(20,0)")).alias(name)
                for name in AMENITIES
            ),
            count_if(_has_either_amenity()).alias("either_amenity"),
        )
    )
    total = col("total_trips")
    eligible = views.with_route_columns(
        per_route.filter(total > more_than), feed, *MISSING_NAME_LABELS
    ).filter(contains_none(map(col, MISSING_NAME_LABELS), exclude))
    return top_k(eligible, k, total.desc(), "route_id").select(
        "route_id",
        *_route_labels(),
        total,
        *(
            percent(col(n), total).alias(f"{n}_pct")
            for n in (*AMENITIES, "either_amenity")
        ),
    )


def lowest_amenity_routes(
    spark: SparkSession, source: Source, *, k: int = 15
) -> DataFrame:
    """Find the routes with the lowest share of trips that guarantee either amenity."""
    feed = open_feed(spark, source)
    per_route = (
        feed.records("trips")
        .groupBy("route_id")
        .agg(
            count("*").alias("total_trips"),
            count_if(_has_either_amenity()).alias("guaranteed_trips"),
        )
    )
    total = col("total_trips")
    guaranteed = col("guaranteed_trips")
    coverage = views.with_route_columns(per_route, feed, *MISSING_NAME_LABELS).select(
        "route_id",
        *_route_labels(),
        total,
        guaranteed,
        (guaranteed / total).alias("ratio"),
    )
    return top_k(coverage, k, asc("ratio"), "route_id").withColumn(
        "pct", percent(guaranteed, total)
    )


def amenity_reporting_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each operator's amenity fields to distinguish absent amenities from missing data.

    ``silent_routes`` counts routes where no trip has a yes or no code. ``is_uniform`` is true if
    all of an operator's trips fall in one code category, which suggests a hard-coded value.
    """
    feed = open_feed(spark, source)
    code = amenity_code("code")
    categories = {
        "yes_trips": code == AMENITY_YES,
        "no_trips": code == AMENITY_NO,
        "unknown_trips": code == AMENITY_UNKNOWN,
        "invalid_trips": ~code.isin(AMENITY_YES, AMENITY_NO, AMENITY_UNKNOWN),
    }
    per_route = (
        feed.records("trips")
        .unpivot("route_id", list(AMENITIES), "amenity", "code")
        .groupBy("route_id", "amenity")
        .agg(
            count("*").alias("total_trips"),
            *(
                count_if(condition).alias(name)
                for name, condition in categories.items()
            ),
        )
    )
    return (
        views.with_route_columns(per_route, feed, "agency_id")
        .groupBy("agency_id", "amenity")
        .agg(
            *(F.sum(name).alias(name) for name in ("total_trips", *categories)),
            count_if(col("yes_trips") + col("no_trips") == 0).alias("silent_routes"),
        )
        .withColumn("is_uniform", greatest(*categories) == col("total_trips"))
    )


def step_free_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures per station where both train and platform are wheelchair accessible.

    A stop with null or unknown ``wheelchair_boarding`` inherits the value of its direct parent.
    """
    feed = open_feed(spark, source)
    boardable = views.non_terminal_calls(feed).filter("can_board")
    per_stop = (
        feed.with_trip(boardable, "wheelchair_accessible")
        .groupBy("stop_id")
        .agg(
            count("*").alias("departures"),
            count_if(col("wheelchair_accessible") == AMENITY_YES).alias("accessible"),
        )
    )
    step_free = col("is_step_free").cast("int")
    return (
        per_stop.join(_stop_accessibility(feed), "stop_id")
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("departure_count"),
            F.sum("accessible").alias("vehicle_ok"),
            F.sum(col("departures") * step_free).alias("stop_ok"),
            F.sum(col("accessible") * step_free).alias("both_ok"),
        )
        .withColumn("both_pct", percent(col("both_ok"), col("departure_count")))
    )


def _stop_accessibility(feed: Feed) -> DataFrame:
    stops = views.stops(feed)
    parents = stops.select(
        col("stop_id").alias("parent_station"),
        col("wheelchair_boarding").alias("inherited"),
    )
    boarding_code = nullif("wheelchair_boarding", lit(str(AMENITY_UNKNOWN)))
    return lookup_join(stops, parents, "parent_station", "left").select(
        "stop_id",
        "station_id",
        coalesce(boarding_code, "inherited")
        .eqNullSafe(str(AMENITY_YES))
        .alias("is_step_free"),
    )


def _has_either_amenity() -> Column:
    wheelchair, bikes = (col(name) == AMENITY_YES for name in AMENITIES)
    return wheelchair | bikes


def _route_labels() -> list[Column]:
    return [
        default_if_empty(col(name), label).alias(name)
        for name, label in MISSING_NAME_LABELS.items()
    ]
