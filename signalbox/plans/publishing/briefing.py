"""Publish the five standard timetable planning reports as a single briefing."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from signalbox.operators.relational import union_all
from signalbox.plans import reports
from signalbox.plans.loading.packages import import_feed_packages
from signalbox.plans.reports.amenities import amenity_coverage_by_route_id
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store


class _ReportMapping(NamedTuple):
    """A report job and the mapping of its columns to the briefing schema."""

    job: Callable[[SparkSession, Source], DataFrame]
    label: str
    measure: str
    tie_break: str
    pct: str | None = None


_REPORT_MAPPINGS = {
    "peak_hours": _ReportMapping(
        reports.peak_hours, "hour_of_day", "departure_count", "hour_of_day"
    ),
    "busiest_platforms": _ReportMapping(
        reports.busiest_platforms, "platform_code", "departure_count", "platform_code"
    ),
    "morning_destinations": _ReportMapping(
        reports.morning_destinations, "trip_headsign", "trip_count", "trip_headsign"
    ),
    "service_frequency": _ReportMapping(
        reports.service_frequency,
        "frequency_category",
        "service_count",
        "frequency_category",
        "percentage_share",
    ),
    "amenity_coverage": _ReportMapping(
        amenity_coverage_by_route_id,
        "route_long_name",
        "total_trips",
        "route_id",
        "either_amenity_pct",
    ),
}


def publish_briefing(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Publish the five reports as separate tables and return their union in the briefing schema."""
    feed = open_feed(spark, source)
    published = Store(spark, store).publish(
        **{name: mapping.job(spark, feed) for name, mapping in _REPORT_MAPPINGS.items()}
    )

    def build_summary(name: str, mapping: _ReportMapping) -> DataFrame:
        # Each report has at most a few dozen rows, so a single-partition window is safe.
        window = Window.partitionBy("report").orderBy(
            desc(mapping.measure), mapping.tie_break
        )
        return (
            published.read(name)
            .withColumn("report", lit(name))
            .select(
                "report",
                row_number().over(window).cast("bigint").alias("row_no"),
                col(mapping.label).cast("string").alias("label"),
                col(mapping.measure).alias("measure"),
                (col(mapping.pct) if mapping.pct else lit(None))
                .cast("double")
                .alias("pct"),
            )
        )

    return union_all(
        build_summary(name, mapping) for name, mapping in _REPORT_MAPPINGS.items()
    )


def feed_files_to_report(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Import and validate packaged CSV feeds, then build and publish the briefing."""
    path = Store(spark, store).folder.path
    import_feed_packages(spark, source, store=path)
    return publish_briefing(spark, path, store=path)
