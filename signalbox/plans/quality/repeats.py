"""Duplicate detection and deduplication for feed rows and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from signalbox.functions.fingerprints import set_fingerprint
from signalbox.functions.text import matching_labels
from signalbox.operators.calendars import with_shared_days
from signalbox.operators.keys import deduplicate_with_counts
from signalbox.operators.ordered import (
    with_running_aggregates,
    first_before,
    has_large_group,
    min_before,
    row_index,
)
from signalbox.operators.relational import lookup_join, union_all
from signalbox.plans import views
from signalbox.schema import STOP_TIMES, TABLES, TRANSFERS, TableSpec
from signalbox.scratch import materialize
from signalbox.session import run_concurrently
from signalbox.sources.feed import Source, open_feed


def dedupe_stop_times(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the first ingested row for each trip and stop sequence, and count its duplicates."""
    stop_times = open_feed(spark, source).accepted("stop_times")
    return deduplicate_with_counts(stop_times.drop("delivery_no"), STOP_TIMES.key)


def dedupe_transfers_null_safe(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the first row for each transfer key using null-safe equality, and count duplicates.

    The table's key treats nulls as distinct, so it never deduplicates rules with null trip ids.
    """
    transfers = open_feed(spark, source).accepted("transfers")
    return deduplicate_with_counts(transfers.drop("delivery_no"), TRANSFERS.key)


def skipped_row_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the conflicting duplicates that an import skips and the columns they would have changed.

    Each table is shuffled once, with its native column types, regardless of the duplicate count.
    """
    feed = open_feed(spark, source)
    specs = TABLES.values()
    return union_all(
        run_concurrently(
            spark, lambda s: _find_conflicting_duplicates(feed.keyed(s.name), s), specs
        )
    )


def duplicate_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips with the same route, stop sequence and times as another trip.

    The smallest trip id in each group is kept. ``shared_days`` counts the dates on which both the
    duplicate and the kept trip run, inflating departure counts.
    """
    feed = open_feed(spark, source)
    itineraries = (
        feed.along_trips(views.calls(feed), position=row_index())
        .groupBy("trip_id")
        .agg(
            set_fingerprint("position", "stop_id", "arrival", "departure").alias(
                "itinerary"
            )
        )
        .filter(col("itinerary.size") >= 2)
    )
    trips = materialize(feed.with_trip(itineraries, "route_id", "service_id"))
    group_cols = ["route_id", "itinerary"]
    groups = trips.groupBy(*group_cols).agg(
        F.min("trip_id").alias("kept_trip_id"),
        min_by("service_id", "trip_id").alias("kept_service_id"),
        count("*").alias("group_size"),
    )
    members = lookup_join(trips, groups.filter(col("group_size") > 1), group_cols)
    duplicates = materialize(members.filter(col("trip_id") != col("kept_trip_id")))
    return with_shared_days(
        duplicates, views.service_days(feed), "service_id", "kept_service_id"
    ).select("trip_id", "kept_trip_id", "group_size", "shared_days")


def _find_conflicting_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows whose non-key columns differ from the first row with the same key."""
    value_cols = sorted(set(spec.columns) - set(spec.key))
    row_values = col("own")
    kept_values = col("kept")
    with_kept_row = with_running_aggregates(
        df.select(*spec.key, "row_id", struct(*value_cols).alias("own")),
        spec.key,
        ["row_id"],
        sliced=has_large_group(df, spec.key),
        kept=first_before(row_values),
        kept_row_id=min_before(col("row_id")),
    )
    changed_cols = matching_labels(
        {name: ~row_values[name].eqNullSafe(kept_values[name]) for name in value_cols}
    )
    return with_kept_row.filter(row_values != kept_values).select(
        lit(spec.name).alias("table_name"),
        "row_id",
        "kept_row_id",
        changed_cols.alias("changed_columns"),
    )
