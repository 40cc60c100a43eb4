"""Platform utilization metrics over active service dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, unix_date

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import DAY, HOUR
from signalbox.operators.intervals import daily_overlaps
from signalbox.operators.keys import first_per_key
from signalbox.operators.relational import lookup_join
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed


def platform_peak_window(
    spark: SparkSession, source: Source, *, window_seconds: int = HOUR
) -> DataFrame:
    """Return each stop's peak departure count in a sliding window, and the earliest such window.

    Each departure starts an interval of ``window_seconds`` (one hour by default). At peak overlap,
    the next interval to end belongs to the departure that starts the busiest window.
    """
    feed = open_feed(spark, source)
    start = col("departure")
    departures = views.calls(feed).filter(
        col("stop_id").isNotNull() & start.isNotNull()
    )
    intervals = views.explode_service_periods(
        feed.with_trip(departures, "service_id"), feed
    ).withColumns({"start": start, "end": start + window_seconds})
    daily_peaks = daily_overlaps(
        intervals, "stop_id", views.find_skewed_keys(feed, "stop_id")
    )

    peak = col("peak")
    window_start = col("peak_until") - window_seconds
    start_epoch = unix_date("date").cast("bigint") * DAY + window_start
    earliest_windows = daily_peaks.groupBy("stop_id", peak).agg(
        F.min(start_epoch).alias("moment")
    )
    return first_per_key(earliest_windows, ["stop_id"], [peak.desc()]).select(
        "stop_id",
        peak.alias("peak_departures"),
        date_from_unix_date(floor_div(col("moment"), DAY).cast("int")).alias(
            "window_date"
        ),
        pmod("moment", lit(DAY)).alias("window_start_seconds"),
    )


def platform_conflicts(
    spark: SparkSession, source: Source, *, clearance_seconds: int = 60
) -> DataFrame:
    """Find platforms that multiple trains are scheduled to occupy at the same time.

    A train occupies its platform from arrival until ``clearance_seconds`` after departure.
    Overlapping pairs are counted at each arrival, without materializing the pairs.
    """
    feed = open_feed(spark, source)
    valid_calls = views.calls(feed).filter(col("arrival") <= col("departure"))
    platforms = feed.records("stops").filter(col("platform_code").isNotNull())
    platform_calls = lookup_join(
        feed.with_trip(valid_calls, "service_id"), platforms, "stop_id", "left_semi"
    )
    intervals = views.explode_service_periods(platform_calls, feed).withColumns(
        {"start": col("arrival"), "end": col("departure") + clearance_seconds}
    )
    return (
        daily_overlaps(intervals, "stop_id", views.find_skewed_keys(feed, "stop_id"))
        .groupBy("stop_id")
        .agg(
            F.sum("opened").alias("occupations"),
            F.sum("pairs").alias("conflicting_pairs"),
            F.max("peak").alias("max_at_once"),
        )
        .filter(col("conflicting_pairs") > 0)
    )
