"""Detect changes in later deliveries that the store's keep-first deduplication hides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from signalbox.functions.times import parse_time
from signalbox.limits import max_group_rows
from signalbox.operators.calendars import explode_dates
from signalbox.operators.keys import (
    first_per_key,
    all_non_empty,
    latest_delivery_sort_key,
)
from signalbox.operators.ordered import with_running_aggregates, previous_row
from signalbox.operators.relational import lookup_join, union_all
from signalbox.plans import views
from signalbox.schema import STOP_TIMES, TABLES, TRIPS, TableSpec
from signalbox.scratch import materialize, materialize_with_metric
from signalbox.sources.feed import Feed, Source, open_feed

_KEY_COUNT_COLUMNS = ("new_keys", "corrected_keys", "repeated_keys")


def delivery_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, corrected and repeated (unchanged) keys per delivery and table.

    The first row for each key in a delivery is compared with the first row in the most recent
    earlier delivery containing that key. Other rows count as duplicates or null-key rows.
    """
    feed = open_feed(spark, source)

    def count_rows(spec: TableSpec) -> DataFrame:
        return (
            feed.raw(spec.name)
            .groupBy("delivery_no")
            .agg(
                lit(spec.name).alias("table_name"),
                F.count("*").alias("total_rows"),
                count_if(~all_non_empty(spec, spec.key)).alias("null_key_rows"),
            )
        )

    totals, file_count = materialize_with_metric(
        union_all(map(count_rows, TABLES.values())), F.count("*")
    )
    # After deduplication, a key has at most one row per delivery.
    sliced = file_count > max_group_rows(spark)
    all_tables = totals.select(
        "delivery_no", explode(lit(list(TABLES))).alias("table_name")
    )
    changes = (
        _count_key_changes(feed, spec, sliced=sliced) for spec in TABLES.values()
    )

    total_rows, null_key_rows, *key_counts = (
        zeroifnull(F.sum(name))
        for name in ("total_rows", "null_key_rows", *_KEY_COUNT_COLUMNS)
    )
    return (
        union_all([totals, all_tables, *changes])
        .groupBy("delivery_no", "table_name")
        .agg(
            total_rows.alias("total_rows"),
            null_key_rows.alias("null_key_rows"),
            (total_rows - null_key_rows - sum(key_counts)).alias("duplicate_rows"),
            *(
                count.alias(name)
                for count, name in zip(key_counts, _KEY_COUNT_COLUMNS, strict=True)
            ),
        )
    )


def timetable_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List the dated trip runs that later deliveries cancel, add or alter.

    Compares the timetable built from each key's first row with the one from its latest delivery.
    A run is altered if any call's stop or time changed. Only affected runs are exploded into dates.
    """
    original_feed = open_feed(spark, source)
    revised_feed = Feed(
        lambda name: first_per_key(
            original_feed.keyed(name), TABLES[name].key, [latest_delivery_sort_key()]
        ),
        is_clean=True,
    )
    times = (
        parse_time(col(f"{name}_time")).alias(name) for name in ("arrival", "departure")
    )
    calls = _first_and_latest_values(
        original_feed, STOP_TIMES, struct("stop_id", *times)
    )
    change_counts = (
        calls.filter(col("before") != col("after")).groupBy("trip_id").count()
    )
    trips = materialize(
        _first_and_latest_values(original_feed, TRIPS, struct("service_id", "route_id"))
        .join(change_counts, "trip_id", "left")
        .select(
            "trip_id",
            "after.route_id",
            zeroifnull("count").alias("changed_calls"),
            array("before.service_id", "after.service_id").alias("services"),
        )
    )

    def get_day_masks(feed: Feed, version: int, output_col: str) -> DataFrame:
        pairs = trips.select(
            "services", col("services")[version].alias("service_id")
        ).distinct()
        return views.explode_service_periods(pairs, feed).withColumnRenamed(
            "days", output_col
        )

    before, after = (zeroifnull(F.max(name)) for name in ("before", "after"))
    overlap = before.bitwiseAND(after)
    status_masks = {
        "cancelled": before - overlap,
        "added": after - overlap,
        "altered": overlap,
    }
    service_statuses = (
        union_all(
            [
                get_day_masks(original_feed, 0, "before"),
                get_day_masks(revised_feed, 1, "after"),
            ]
        )
        .groupBy("services", "period")
        .agg(*(mask.alias(status) for status, mask in status_masks.items()))
        .unpivot(["services", "period"], list(status_masks), "status", "days")
        .filter(col("days") != 0)
    )
    is_affected = (col("status") != "altered") | (col("changed_calls") > 0)
    runs = explode_dates(
        lookup_join(trips, service_statuses, "services").filter(is_affected)
    )
    return runs.select("trip_id", "service_date", "route_id", "status", "changed_calls")


def _count_key_changes(feed: Feed, spec: TableSpec, *, sliced: bool) -> DataFrame:
    deduplicated = first_per_key(feed.keyed(spec.name), [*spec.key, "delivery_no"])
    with_previous = with_running_aggregates(
        deduplicated,
        spec.key,
        ["delivery_no"],
        sliced=sliced,
        previous=previous_row(*spec.columns),
    )
    is_unchanged = col("previous") == struct(*spec.columns)
    conditions = (col("previous").isNull(), ~is_unchanged, is_unchanged)
    return with_previous.groupBy("delivery_no").agg(
        lit(spec.name).alias("table_name"),
        *(
            count_if(cond).alias(name)
            for cond, name in zip(conditions, _KEY_COUNT_COLUMNS, strict=True)
        ),
    )


def _first_and_latest_values(feed: Feed, spec: TableSpec, value: Column) -> DataFrame:
    """Return each key's value in its first row (``before``) and latest delivery (``after``)."""
    rows = feed.keyed(spec.name).withColumn("value", value)
    return rows.groupBy(*spec.key).agg(
        min_by("value", "row_id").alias("before"),
        min_by("value", latest_delivery_sort_key()).alias("after"),
    )
