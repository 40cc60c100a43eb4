"""Reports on trip origins and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from signalbox.functions.times import is_lexically_before
from signalbox.operators.keys import first_per_key
from signalbox.operators.relational import top_k
from signalbox.sources.feed import Feed, Source, open_feed

NOON = "12:00:00"

# The origin is the first row with the lowest stop_sequence, so no deduplication pass is needed.
STOP_SEQUENCE_ORDER = ("stop_sequence", "row_id")


def trip_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's origin: the call with the lowest ``stop_sequence``, values unchanged."""
    stop_times = open_feed(spark, source).keyed("stop_times")
    origins = first_per_key(stop_times, ["trip_id"], STOP_SEQUENCE_ORDER)
    return origins.select("trip_id", "stop_sequence", "stop_id", "departure_time")


def trips_with_headsign(feed: Feed) -> DataFrame:
    """Return ``trip_id`` and ``trip_headsign`` for trips with a non-null headsign."""
    return feed.records("trips").select("trip_id", "trip_headsign").dropna()


def morning_destinations(
    spark: SparkSession, source: Source, *, before: str = NOON, k: int = 3
) -> DataFrame:
    """Find the most frequent destinations of trips that leave their origin before noon.

    Trips with no departure time at their origin are excluded.
    """
    feed = open_feed(spark, source)
    counts = (
        trip_origins(spark, feed)
        .filter(is_lexically_before(col("departure_time"), before))
        .join(trips_with_headsign(feed), "trip_id")
        .groupBy("trip_headsign")
        .agg(count("*").alias("trip_count"))
    )
    return top_k(counts, k, desc("trip_count"), "trip_headsign")
