"""Expressions for GTFS time and date strings.

Times are relative to the start of the service day and may exceed 24:00, so they are stored as
seconds rather than timestamps. No expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    substring,
    substring_index,
    weekday,
    when,
)

from signalbox.functions.numbers import floor_div, leading_integer

HOUR = 3_600
DAY = 86_400

_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_time(text: Column) -> Column:
    """Parse strict ``H:MM:SS`` or ``HH:MM:SS`` to seconds (no midnight wrap); null if invalid."""
    hours = substring_index(text, ":", 1).try_cast("bigint")
    minutes = substring(text, -5, 2).try_cast("bigint")
    seconds = substring(text, -2, 2).try_cast("bigint")
    return when(text.rlike(_TIME_PATTERN), hours * HOUR + minutes * 60 + seconds)


def clock_hour(seconds: Column) -> Column:
    """Convert seconds since midnight to the hour of day, 0 to 23."""
    return floor_div(seconds, HOUR) % 24


def lenient_hour(text: Column) -> Column:
    """Extract the hour from the first two characters of any non-null time string.

    ``25:10:00`` gives 1, ``7:05:00`` gives 7 and ``xx`` gives 0. A minus sign is preserved.
    """
    return leading_integer(substring(text, 1, 2)) % 24


def is_lexically_before(text: Column, cutoff: str) -> Column:
    """Return whether a time string sorts before ``cutoff``. An unpadded ``7:05:00`` sorts late."""
    return text < lit(cutoff)


def parse_date(text: Column) -> Column:
    """Parse a strict eight-digit ``yyyyMMdd`` date; null if malformed or not a calendar date."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return when(text.rlike(_DATE_PATTERN), concat_ws("-", *parts).try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as a GTFS ``yyyyMMdd`` string."""
    return replace(date.cast("string"), lit("-"), lit(""))


def weekday_no(date: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(date) + 1).cast("bigint")
