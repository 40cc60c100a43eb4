"""Service coverage over the year. A *run* is one trip on one of its service days.

Trips are aggregated per service before joining to the calendar, which avoids one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from signalbox.functions.times import parse_date
from signalbox.operators.calendars import explode_dates
from signalbox.operators.relational import lookup_join, union_all, with_prefix
from signalbox.plans import views
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed


def monthly_route_service(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate runs and running time by route and month, zero-filling between active months."""
    feed = open_feed(spark, source)
    duration = greatest(col("end_seconds") - col("start_seconds"), lit(0))
    per_service_df = (
        _get_trips_with_route(feed)
        .join(views.trip_spans(feed), "trip_id", "left")
        .groupBy("route_id", "service_id")
        .agg(count("*").alias("run_count"), F.sum(duration).alias("running_seconds"))
    )
    totals = [F.sum(name).alias(name) for name in ("run_count", "running_seconds")]
    active_months_df = (
        explode_dates(views.explode_service_periods(per_service_df, feed))
        .groupBy("route_id", "service_date")
        .agg(*totals)
        .groupBy("route_id", trunc("service_date", "month").alias("month"))
        .agg(count("*").alias("active_days"), *totals)
    )

    # Explode each active month to fill in the idle months before the route's next active one.
    month = col("month")
    month_offset = col("months_later")
    month_index = year(month) * 12 + F.month(month)
    route_window = Window.partitionBy("route_id")
    idle_months = coalesce(
        lead(month_index).over(route_window.orderBy(month)) - month_index - 1, lit(0)
    )
    measures = ("run_count", "active_days", "running_seconds")
    all_months_df = (
        active_months_df.withColumn("idle_months", idle_months)
        .withColumn("months_later", explode(sequence(lit(0), "idle_months")))
        .select(
            "route_id",
            add_months(month, month_offset).alias("month_start"),
            *(
                when(month_offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
    previous_run_count = lag("run_count").over(route_window.orderBy("month_start"))
    return all_months_df.withColumn("run_change", col("run_count") - previous_run_count)


def route_service_gaps(
    spark: SparkSession, source: Source, *, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` days between each route's service dates."""
    feed = open_feed(spark, source)
    services_df = (
        _get_trips_with_route(feed).select("route_id", "service_id").distinct()
    )
    route_masks_df = (
        views.explode_service_periods(services_df, feed)
        .groupBy("route_id", "period")
        .agg(bit_or("days").alias("days"))
    )
    previous_date = lag("service_date").over(
        Window.partitionBy("route_id").orderBy("service_date")
    )
    return (
        explode_dates(route_masks_df)
        .select(
            "route_id",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("service_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", (datediff("gap_end", "gap_start") + 1).cast("bigint"))
        .filter(col("gap_days") >= min_days)
    )


def feed_validity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each declared validity period with the dates on which trips actually run.

    Trips are not linked to a feed, so every period is compared with all runs. Measures are derived
    from running totals at the period's start and end, which avoids a range join on dates.
    """
    feed = open_feed(spark, source)
    start = col("start_date")
    end = col("end_date")
    periods_df = feed.records("feed_info").select(
        "feed_id",
        parse_date(col("feed_start_date")).alias("start_date"),
        parse_date(col("feed_end_date")).alias("end_date"),
    )
    boundary_dates_df = periods_df.select(
        explode(array(start, end)).alias("date")
    ).dropna()
    totals_df = materialize(_running_totals(feed, boundary_dates_df))
    for prefix in ("start_", "end_"):
        periods_df = lookup_join(
            periods_df, with_prefix(totals_df, prefix), f"{prefix}date", "left"
        )

    runs_before_start = col("start_runs_before")
    runs_through_end = col("end_runs_through")
    active_days = col("end_days_through") - col("start_days_before")
    measures = {
        "runs_before": runs_before_start,
        "runs_inside": runs_through_end - runs_before_start,
        "runs_after": col("end_all_runs") - runs_through_end,
        "idle_days": datediff(end, start) + 1 - active_days,
    }
    status = when(start <= end, "ok").when(start > end, "reversed").otherwise("undated")
    return periods_df.select(
        "feed_id",
        status.alias("status"),
        *(when(start <= end, value).alias(name) for name, value in measures.items()),
    )


def _running_totals(feed: Feed, extra_dates_df: DataFrame) -> DataFrame:
    """Compute exclusive and inclusive running totals of runs and active days by date.

    Covers dates that have runs plus those in ``extra_dates_df``. The unpartitioned window processes
    one row per calendar date, so its size does not grow with the timetable.
    """
    per_service_df = (
        feed.records("trips").groupBy("service_id").agg(count("*").alias("runs"))
    )
    service_dates_df = explode_dates(
        views.explode_service_periods(per_service_df, feed), "date"
    )
    daily_df = (
        union_all([service_dates_df, extra_dates_df.withColumn("runs", lit(0))])
        .groupBy("date")
        .agg(F.sum("runs").alias("runs"))
    )
    totals = {"all_runs": F.sum("runs").over(Window.partitionBy())}
    for name, daily_value in {
        "runs": col("runs"),
        "days": (col("runs") > 0).cast("int"),
    }.items():
        totals[f"{name}_through"] = F.sum(daily_value).over(Window.orderBy("date"))
        totals[f"{name}_before"] = totals[f"{name}_through"] - daily_value
    return daily_df.withColumns(totals)


def _get_trips_with_route(feed: Feed) -> DataFrame:
    return feed.records("trips").filter(col("route_id").isNotNull())
