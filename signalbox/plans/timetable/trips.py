"""Trip summaries, stop patterns and run times between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from signalbox.functions import day_bits
from signalbox.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    row_index,
)
from signalbox.operators.relational import lookup_join
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed


def trip_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each trip's endpoints, duration, distance and number of service days.

    Trips without calls are included.
    """
    feed = open_feed(spark, source)
    day_counts = (
        views.service_days(feed)
        .groupBy("service_id")
        .agg(F.sum(day_bits.count_days(col("days"))).alias("service_days"))
    )
    trips = feed.records("trips").join(views.trip_spans(feed), "trip_id", "left")
    return lookup_join(trips, day_counts, "service_id", "left").select(
        "trip_id",
        "route_id",
        coalesce("call_count", lit(0)).alias("call_count"),
        "origin_stop_id",
        "final_stop_id",
        "start_seconds",
        "end_seconds",
        (col("end_seconds") - col("start_seconds")).alias("duration_seconds"),
        "distance_km",
        coalesce("service_days", lit(0)).alias("service_days"),
    )


def stop_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the distinct station sequences of each route and direction by descending trip count.

    Calls at stops missing from ``stops`` are excluded. Platforms and times are ignored.
    """
    feed = open_feed(spark, source)
    route_keys = ["route_id", "direction_id"]
    sorted_calls = sort_array(collect_list(struct("stop_sequence", "station_id")))
    sequences = (
        views.with_station(feed.stop_times_by_trip(), feed)
        .groupBy("trip_id")
        .agg(sorted_calls["station_id"].alias("station_ids"))
    )
    patterns = (
        feed.with_trip(sequences, *route_keys)
        .filter(col("route_id").isNotNull())
        .groupBy(*route_keys, "station_ids")
        .agg(count("*").alias("trip_count"), F.min("trip_id").alias("first_trip_id"))
    )
    ranked = with_running_aggregates(
        patterns.withColumn("most_used_first", -col("trip_count")),
        route_keys,
        ["most_used_first", "first_trip_id"],
        sliced=has_large_group(feed.keyed("trips"), route_keys),
        ahead=row_index(),
    )
    return ranked.select(
        *route_keys,
        (col("ahead") + 1).alias("pattern_rank"),
        "station_ids",
        "trip_count",
        "first_trip_id",
    )


def segment_run_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the leg count and the min, median and max run time between adjacent stations.

    The median is exact. It is computed from a histogram of run times, so its cost depends on the
    number of distinct values rather than the number of legs.
    """
    feed = open_feed(spark, source)
    run_seconds = col("run_seconds")
    seconds = col("seconds")
    leg_count = col("legs")
    histogram = (
        views.legs(feed)
        .groupBy(
            "from_stop_id",
            "to_stop_id",
            when(run_seconds >= 0, run_seconds).alias("seconds"),
        )
        .agg(count("*").alias("legs"))
    )
    return (
        views.filter_interstation_links(histogram, feed)
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.sum(leg_count).alias("leg_count"),
            F.sum(when(seconds.isNotNull(), leg_count).otherwise(0)).alias(
                "timed_legs"
            ),
            F.min(seconds).alias("min_seconds"),
            percentile(seconds, 0.5, leg_count).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )
