"""Service spans and route headways per station."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, inline, lit, posexplode, struct

from signalbox.functions import day_bits
from signalbox.operators.relational import lookup_join
from signalbox.operators.timelines import Timelines, summarize_timelines
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed


def station_service_span(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last boardable departure per station and weekday.

    Departures past 24:00, such as a late last train, count under the weekday of their service day.
    """
    feed = open_feed(spark, source)
    per_weekday = (
        F.sum(day_bits.count_on_weekday(col("days"), day)) for day in range(7)
    )
    weekday_counts = array(*per_weekday).alias("week")
    weekdays = views.service_days(feed).groupBy("service_id").agg(weekday_counts)
    boardable = views.non_terminal_calls(feed).filter(
        col("can_board") & col("departure").isNotNull()
    )
    departures = lookup_join(
        feed.with_trip(boardable, "service_id"), weekdays, "service_id"
    )
    return (
        views.with_station(departures, feed)
        .select("station_id", "departure", posexplode("week").alias("weekday", "dates"))
        .filter(col("dates") > 0)
        .groupBy("station_id", (col("weekday") + 1).cast("bigint").alias("weekday_no"))
        .agg(
            F.min("departure").alias("first_seconds"),
            F.max("departure").alias("last_seconds"),
            F.sum("dates").alias("departure_count"),
        )
    )


def route_headways(spark: SparkSession, source: Source) -> DataFrame:
    """Compute headways (intervals between successive departures) per route, direction and station.

    Headways are computed per service day, then aggregated. Simultaneous departures have headway 0.
    """
    feed = open_feed(spark, source)
    group_cols = ["route_id", "direction_id", "station_id"]
    timed_calls = views.non_terminal_calls(feed).dropna(subset="departure")
    route_calls = feed.with_trip(timed_calls, "route_id", "direction_id", "service_id")
    station_calls = views.with_station(route_calls.dropna(subset="route_id"), feed)
    departures = _merge_simultaneous_departures(
        views.explode_service_periods(station_calls, feed), group_cols
    )

    def compute_headway_stats(timelines: Timelines) -> list[np.ndarray]:
        times = timelines.columns["departure"]
        train_counts = timelines.columns["trains"]
        headways = np.diff(times, prepend=0)
        headways[timelines.starts] = 0
        total = timelines.reduce(np.add, headways)
        longest = timelines.reduce(np.maximum, headways)
        headways[timelines.starts] = np.iinfo(headways.dtype).max
        shortest = timelines.reduce(np.minimum, headways * (train_counts == 1))
        return [timelines.reduce(np.add, train_counts) - 1, total, shortest, longest]

    metric_cols = ["headways", "total", "shortest", "longest"]
    daily = summarize_timelines(
        departures, group_cols, ["departure"], compute_headway_stats, metric_cols
    )
    return (
        daily.filter(col("headways") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("headways").alias("headway_count"),
            F.min("shortest").alias("min_seconds"),
            (F.sum("total") / F.sum("headways")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )


def _merge_simultaneous_departures(
    departures: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Aggregate each group to at most two rows per period and second, with a ``trains`` count.

    One row holds the mask of dates with a departure. Extra departures in the same second only add
    zero headways, regardless of date, so the other row assigns them all to the first date.
    """
    day_mask = bit_or("days")
    extra_count = F.sum(day_bits.count_days(col("days"))) - day_bits.count_days(
        day_mask
    )
    rows = array(
        struct(day_mask.alias("days"), lit(1).alias("trains")),
        struct(
            day_mask.bitwiseAND(-day_mask).alias("days"), extra_count.alias("trains")
        ),
    )
    key_cols = [*group_cols, "period", "departure"]
    merged = departures.groupBy(*key_cols).agg(rows.alias("rows"))
    return merged.select(*key_cols, inline("rows")).filter(col("trains") > 0)
