"""Service calendars as date bitmasks; see :mod:`signalbox.functions.day_bits` for the encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    when,
)

from signalbox.functions import day_bits
from signalbox.functions.times import parse_date
from signalbox.operators.relational import lookup_join
from signalbox.schema import WEEKDAYS

# Values of calendar_dates.exception_type.
ADDED, REMOVED = 1, 2


def service_day_masks(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return active service dates as ``service_id``, ``period`` and a non-zero ``days`` bitmask.

    A service runs on the flagged weekdays in its date range, plus added dates, minus removed dates.
    Invalid dates and reversed ranges are ignored. Both inputs must have unique, non-null keys.
    """
    weekday_bits = (
        when(col(day) == 1, 1 << i).otherwise(0) for i, day in enumerate(WEEKDAYS)
    )
    start_date = col("first")
    end_date = col("last")
    date_ranges = (
        calendar.select(
            "service_id",
            day_bits.weekly_mask(sum(weekday_bits)).alias("pattern"),
            parse_date(col("start_date")).alias("first"),
            parse_date(col("end_date")).alias("last"),
        )
        .filter((col("pattern") != 0) & (start_date <= end_date))
        .transform(with_periods_between, "first", "last")
    )
    regular_masks = date_ranges.select(
        "service_id",
        "period",
        col("pattern").bitwiseAND(col("in_range")).alias("days"),
        lit(ADDED).alias("exception_type"),
    )
    exception_masks = (
        calendar_dates.filter(col("exception_type").isin(ADDED, REMOVED))
        .select("service_id", parse_date(col("date")).alias("date"), "exception_type")
        .dropna(subset="date")
        .transform(as_masks)
    )
    added_days, removed_days = (
        bit_or(when(col("exception_type") == exception_type, col("days")).otherwise(0))
        for exception_type in (ADDED, REMOVED)
    )
    return (
        regular_masks.unionByName(exception_masks)
        .groupBy("service_id", "period")
        .agg(day_bits.exclude_days(added_days, removed_days).alias("days"))
        .filter(col("days") != 0)
    )


def with_periods_between(rows: DataFrame, first: str, last: str) -> DataFrame:
    """Explode each date range into one row per ``period``, with an ``in_range`` date bitmask."""
    start, end = col(first), col(last)
    periods = sequence(day_bits.period_index(start), day_bits.period_index(end))
    return rows.withColumn("period", explode(periods)).withColumn(
        "in_range", day_bits.date_range_mask(col("period"), start, end)
    )


def explode_days(rows: DataFrame) -> DataFrame:
    """Explode the ``days`` bitmask into one ``day`` row per set bit. Preserves partitioning."""
    candidates = rows.withColumn(
        "day", explode(sequence(lit(0), lit(day_bits.PERIOD_DAYS - 1)))
    )
    return candidates.filter(getbit("days", "day") == 1).drop("days")


def explode_dates(rows: DataFrame, output_col: str = "service_date") -> DataFrame:
    """Explode ``period`` and the ``days`` bitmask into one row per date."""
    date = day_bits.date_from_offset(col("period"), col("day"))
    return explode_days(rows).withColumn(output_col, date).drop("period", "day")


def as_masks(rows: DataFrame) -> DataFrame:
    """Replace ``date`` with its ``period`` and a single-bit ``days`` mask."""
    date = col("date")
    return rows.withColumns(
        {
            "period": day_bits.period_index(date),
            "days": day_bits.single_day_mask(day_bits.day_offset(date)),
        }
    ).drop("date")


def shift_dates(rows: DataFrame, offset_col: str) -> DataFrame:
    """Shift each row's dates forward by ``offset_col`` days, which must be less than one period.

    Dates that overflow into the next period are emitted in a separate row.
    """
    days, offset = col("days"), col(offset_col)
    shifted_masks = array(
        day_bits.shift_later(days, offset).bitwiseAND(day_bits.ALL_DAYS_MASK),
        day_bits.shift_earlier(days, day_bits.PERIOD_DAYS - offset),
    )
    exploded = rows.select("*", posexplode(shifted_masks).alias("_carry", "_days"))
    return (
        exploded.filter(col("_days") != 0)
        .withColumns({"period": col("period") + col("_carry"), "days": col("_days")})
        .drop("_carry", "_days")
    )


def with_shared_days(
    rows: DataFrame, masks: DataFrame, first: str, second: str
) -> DataFrame:
    """Add ``shared_days``, the number of dates on which the services in both columns run.

    The count is computed once per distinct pair of services.
    """
    pair_cols = [first, second]
    first_masks = masks.withColumnsRenamed({"service_id": first, "days": "first_days"})
    second_masks = masks.withColumnRenamed("service_id", second)
    pair_masks = lookup_join(
        lookup_join(rows.select(*pair_cols).distinct(), first_masks, first),
        second_masks,
        [second, "period"],
    )
    shared_day_count = day_bits.count_days(col("first_days").bitwiseAND(col("days")))
    pair_counts = pair_masks.groupBy(*pair_cols).agg(
        F.sum(shared_day_count).alias("shared_days")
    )
    return lookup_join(rows, pair_counts, pair_cols, "left").fillna({"shared_days": 0})
