"""Jobs that expand, compare and compact service calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    get,
    lit,
    pmod,
    shiftleft,
    when,
)

from signalbox.functions import day_bits
from signalbox.functions.fingerprints import set_fingerprint
from signalbox.functions.numbers import floor_div
from signalbox.functions.times import format_date
from signalbox.operators.calendars import (
    ADDED,
    REMOVED,
    explode_dates,
    with_periods_between,
)
from signalbox.operators.relational import lookup_join
from signalbox.plans import views
from signalbox.schema import WEEKDAYS
from signalbox.scratch import materialize
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store


def service_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Expand weekly patterns and their exceptions into the dates on which each service runs."""
    return explode_dates(views.service_days(open_feed(spark, source)))


def equivalent_services(spark: SparkSession, source: Source) -> DataFrame:
    """Map each active service to the smallest service id with an identical set of dates."""
    services_df = (
        views.service_days(open_feed(spark, source))
        .groupBy("service_id")
        .agg(
            set_fingerprint("period", "days").alias("dates"),
            F.sum(day_bits.count_days(col("days"))).alias("day_count"),
        )
    )
    groups_df = services_df.groupBy("dates", "day_count").agg(
        F.min("service_id").alias("canonical_service_id"),
        count("*").alias("group_size"),
    )
    return lookup_join(services_df, groups_df, ["day_count", "dates"]).select(
        "service_id", "canonical_service_id", "group_size", "day_count"
    )


def compact_calendar(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Rewrite each service as the weekly pattern that requires the fewest exceptions.

    A weekday is in the pattern if the service runs on more than half of its occurrences between the
    first and last service day. The new ``calendar`` and ``calendar_dates`` tables encode exactly
    the same dates. They are written to a separate store, and a summary per service is returned.
    """
    masks_df = materialize(views.service_days(open_feed(spark, source)))
    patterns_df = materialize(_derive_weekly_patterns(masks_df))
    weekday_flags = [col(day) for day in WEEKDAYS]
    calendar_df = patterns_df.select(
        "service_id",
        *weekday_flags,
        format_date(col("first_day")).alias("start_date"),
        format_date(col("last_day")).alias("end_date"),
    )
    Store(spark, store).publish(
        calendar=calendar_df,
        calendar_dates=_derive_calendar_exceptions(patterns_df, masks_df),
    )
    return patterns_df.select(
        "service_id",
        "first_day",
        "last_day",
        concat_ws("", *weekday_flags).alias("weekday_pattern"),
        "added_dates",
        "removed_dates",
    )


def _derive_weekly_patterns(masks_df: DataFrame) -> DataFrame:
    """Compute each service's date range, weekday flags and resulting exception counts."""
    date = col("service_date")
    first_date, last_date = F.min(date), F.max(date)

    def count_weekday_occurrences(weekday: int) -> Column:
        days_to_first = pmod(weekday - F.weekday(first_date), lit(7))
        return floor_div(datediff(last_date, first_date) - days_to_first, 7) + 1

    weekday_flags = []
    added_count = lit(0)
    removed_count = lit(0)
    for weekday, name in enumerate(WEEKDAYS):
        active_count = count_if(F.weekday(date) == weekday)
        inactive_count = count_weekday_occurrences(weekday) - active_count
        flag = (active_count > inactive_count).cast("bigint")
        weekday_flags.append(flag.alias(name))
        added_count = added_count + (1 - flag) * active_count
        removed_count = removed_count + flag * inactive_count
    return (
        explode_dates(masks_df)
        .groupBy("service_id")
        .agg(
            first_date.alias("first_day"),
            last_date.alias("last_day"),
            *weekday_flags,
            added_count.alias("added_dates"),
            removed_count.alias("removed_dates"),
        )
    )


def _derive_calendar_exceptions(
    patterns_df: DataFrame, masks_df: DataFrame
) -> DataFrame:
    """Build ``calendar_dates`` rows for dates where actual service differs from the pattern."""
    weekly_mask = day_bits.weekly_mask(
        sum(shiftleft(day, n) for n, day in enumerate(WEEKDAYS))
    )
    actual_mask = coalesce("days", lit(0))
    differences_df = (
        with_periods_between(patterns_df, "first_day", "last_day")
        .join(masks_df, ["service_id", "period"], "left")
        .withColumn(
            "days", weekly_mask.bitwiseAND(col("in_range")).bitwiseXOR(actual_mask)
        )
    )
    is_in_pattern = get(array(*WEEKDAYS), F.weekday("service_date")) == 1
    return explode_dates(differences_df).select(
        "service_id",
        format_date(col("service_date")).alias("date"),
        when(is_in_pattern, REMOVED)
        .otherwise(ADDED)
        .cast("bigint")
        .alias("exception_type"),
    )
