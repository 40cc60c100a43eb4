"""Classify service frequency by trip count or by operating days per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from signalbox.functions import day_bits
from signalbox.functions.numbers import floor_div
from signalbox.operators.relational import count_with_share
from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed

# Category labels shown in reports.
HIGH = "High Frequency"
MEDIUM = "Medium Frequency"
LOW = "Low Frequency/Special"


def classify_frequency(
    count: Column, high_above: int, medium: tuple[int, int]
) -> Column:
    """Classify a count as high above ``high_above``, medium in ``medium`` (inclusive), else low."""
    return (
        when(count > high_above, HIGH)
        .when(count.between(*medium), MEDIUM)
        .otherwise(LOW)
    )


def service_trip_counts(
    spark: SparkSession,
    source: Source,
    *,
    high_above: int = 5,
    medium: tuple[int, int] = (2, 4),
) -> DataFrame:
    """Return the trip count and category of each calendar service, including those with no trips.

    The default bands leave a gap, so a service with exactly five trips is classified as low.
    """
    feed = open_feed(spark, source)
    services = feed.accepted("calendar").select("service_id").distinct()
    counts = (
        feed.records("trips")
        .groupBy("service_id")
        .agg(F.count("*").alias("total_trips"))
    )
    return (
        services.join(counts, "service_id", "left")
        .fillna({"total_trips": 0})
        .withColumn(
            "frequency_category",
            classify_frequency(col("total_trips"), high_above, medium),
        )
    )


def service_frequency(
    spark: SparkSession,
    source: Source,
    *,
    high_above: int = 5,
    medium: tuple[int, int] = (2, 4),
) -> DataFrame:
    """Return the count and share of calendar services in each trip-count category."""
    return _class_shares(
        service_trip_counts(spark, source, high_above=high_above, medium=medium)
    )


def service_frequency_wide_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Classify services using bands for busier feeds: over 50 trips, 10 to 50, and under 10."""
    return service_frequency(spark, source, high_above=50, medium=(10, 50))


def weekly_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Classify active services by operating days per week: 5 or more, 2 to 4, or 1.

    Days per week is the number of service days divided by the number of active weeks, rounded down.
    """
    days = col("days")
    days_per_week = floor_div(
        F.sum(day_bits.count_days(days)), F.sum(day_bits.count_weeks(days))
    )
    return _class_shares(
        views.service_days(open_feed(spark, source))
        .groupBy("service_id")
        .agg(
            classify_frequency(days_per_week, high_above=4, medium=(2, 4)).alias(
                "frequency_category"
            )
        )
    )


def _class_shares(services: DataFrame) -> DataFrame:
    return count_with_share(
        services, "frequency_category", "service_count", "percentage_share"
    )
