"""Reports on departure counts by time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, desc, explode, lit, when

from signalbox.functions.numbers import floor_div, percent
from signalbox.functions.times import HOUR, clock_hour, lenient_hour, weekday_no
from signalbox.operators.calendars import explode_dates
from signalbox.plans import views
from signalbox.scratch import materialize_with_metric
from signalbox.sources.feed import Source, open_feed


def peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count timetable departures per hour of the day, busiest first.

    Each call counts once, however often it runs; :func:`dated_departures_by_hour` weighs by days.
    """
    # Aggregate before parsing, since there are far fewer distinct times than calls.
    per_time = (
        open_feed(spark, source).table("stop_times").groupBy("departure_time").count()
    )
    return (
        per_time.dropna()
        .groupBy(lenient_hour(col("departure_time")).alias("hour_of_day"))
        .agg(F.sum("count").alias("departure_count"))
        .orderBy(desc("departure_count"), "hour_of_day")
    )


def dated_departures_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count boardable departures per weekday and hour across all service dates.

    Times past 24:00 roll over to the following date. Calls are pre-aggregated by service and
    hour before the calendar join.
    """
    feed = open_feed(spark, source)
    boardable = views.non_terminal_calls(feed).filter("can_board")
    hour = col("hour")
    per_service = (
        feed.with_trip(boardable, "service_id")
        .groupBy("service_id", floor_div(col("departure"), HOUR).alias("hour"))
        .agg(count("departure").alias("departures"))
        .filter(col("departures") > 0)
    )
    per_date = (
        explode_dates(views.explode_service_periods(per_service, feed))
        .groupBy(
            date_add("service_date", floor_div(hour, 24).cast("int")).alias("date"),
            (hour % 24).alias("hour_of_day"),
        )
        .agg(F.sum("departures").alias("departures"))
    )
    return per_date.groupBy(
        weekday_no(col("date")).alias("weekday_no"), "hour_of_day"
    ).agg(
        F.sum("departures").alias("departure_count"),
        count("*").alias("active_dates"),
        F.max("departures").alias("peak_date_departures"),
    )


def departure_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up departures by operator, mode and hour, with subtotals and a grand total.

    ``detail_level`` is the number of grouping columns, which distinguishes subtotals from real
    nulls. Each trip has one operator and mode, so distinct trips can be summed from per-trip rows.
    """
    feed = open_feed(spark, source)
    dimensions = ["agency_id", "route_type", "hour_of_day"]
    totals = [F.sum(name).alias(name) for name in ("departure_count", "trip_count")]

    # Count each departure under its own hour and under a null hour for the all-day total.
    hours = when(col("hour").isNotNull(), array("hour", lit(None)))
    per_trip = (
        views.calls(feed)
        .select("trip_id", clock_hour(col("departure")).alias("hour"))
        .select("trip_id", explode(hours).alias("hour_of_day"))
        .groupBy("trip_id", "hour_of_day")
        .agg(count("*").alias("departure_count"), lit(1).alias("trip_count"))
    )
    per_route = (
        feed.with_trip(per_trip, "route_id")
        .groupBy("route_id", "hour_of_day")
        .agg(*totals)
    )
    per_operator = views.with_route_columns(per_route, feed, "agency_id", "route_type")
    is_day_total = col("hour_of_day").isNull()
    base_counts, grand_total = materialize_with_metric(
        per_operator.groupBy(*dimensions).agg(*totals),
        F.sum(when(is_day_total, col("departure_count"))),
    )

    levels = (
        when(is_day_total, lit([0, 1, 2])).otherwise(lit([3])).cast("array<bigint>")
    )
    group_cols = (
        when(col("detail_level") > depth, col(name)).alias(name)
        for depth, name in enumerate(dimensions)
    )
    return (
        base_counts.withColumn("detail_level", explode(levels))
        .groupBy("detail_level", *group_cols)
        .agg(*totals)
        .withColumn("share_pct", percent(col("departure_count"), lit(grand_total)))
    )
