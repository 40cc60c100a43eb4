"""Date sets encoded as bitmasks.

The calendar is divided into numbered *periods* of whole weeks starting on a Monday. A date set has
one ``(period, days)`` row per period it overlaps, where bit ``i`` of ``days`` represents the
period's ``i``-th date. Unions, intersections and counts become single bitwise instructions, and a
stop call that runs daily is shuffled once per period instead of once per date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    date_from_unix_date,
    datediff,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
)

from signalbox.functions.numbers import floor_div

PERIOD_WEEKS = 8
PERIOD_DAYS = 7 * PERIOD_WEEKS

ALL_DAYS_MASK = (1 << PERIOD_DAYS) - 1
_MONDAYS_MASK = sum(1 << 7 * week for week in range(PERIOD_WEEKS))
_FIRST_WEEK_MASK = 0b1111111

# Period 0 starts on Monday 1970-01-05, four days after the Unix epoch.
_EPOCH_MONDAY = 4


def period_index(date: Column) -> Column:
    """Return the index of the period containing a date."""
    return floor_div(unix_date(date) - _EPOCH_MONDAY, PERIOD_DAYS).cast("int")


def day_offset(date: Column) -> Column:
    """Return a date's zero-based offset within its period."""
    return pmod(unix_date(date) - _EPOCH_MONDAY, lit(PERIOD_DAYS))


def date_from_offset(period: Column, offset: Column | int) -> Column:
    """Return the date at a day offset within a period."""
    return date_from_unix_date(
        (period * PERIOD_DAYS + offset + _EPOCH_MONDAY).cast("int")
    )


def single_day_mask(offset: Column) -> Column:
    """Return a mask with only the bit at ``offset`` set."""
    return shift_later(lit(1), offset)


def shift_later(mask: Column, num_days: Column) -> Column:
    """Shift a mask ``num_days`` later. Bits may overflow past the end of the period."""
    return call_function("shiftleft", mask.cast("bigint"), num_days.cast("int"))


def shift_earlier(mask: Column, num_days: Column) -> Column:
    """Shift a mask ``num_days`` earlier, dropping bits that fall before the period's start."""
    return call_function("shiftright", mask, num_days.cast("int"))


def exclude_days(mask: Column, excluded_mask: Column) -> Column:
    """Clear the bits of ``mask`` that are set in ``excluded_mask``."""
    return mask.bitwiseAND(bitwise_not(excluded_mask))


def date_range_mask(period: Column, first: Column, last: Column) -> Column:
    """Return the mask of a period's dates from ``first`` to ``last`` inclusive."""

    def prefix_mask(num_days: Column) -> Column:
        return single_day_mask(greatest(lit(0), least(num_days, lit(PERIOD_DAYS)))) - 1

    start = date_from_offset(period, 0)
    return exclude_days(
        prefix_mask(datediff(last, start) + 1), prefix_mask(datediff(first, start))
    )


def weekly_mask(weekday_mask: Column) -> Column:
    """Repeat a seven-bit weekly pattern over a full period. Monday is the least significant bit."""
    return weekday_mask.cast("bigint") * _MONDAYS_MASK


def count_days(mask: Column) -> Column:
    """Count the dates in a mask."""
    return bit_count(mask).cast("bigint")


def count_on_weekday(mask: Column, weekday: int) -> Column:
    """Count the dates in a mask that fall on the given weekday (0 is Monday)."""
    return count_days(mask.bitwiseAND(_MONDAYS_MASK << weekday))


def count_weeks(mask: Column) -> Column:
    """Count the Monday-to-Sunday weeks with at least one date set in the mask."""
    week_masks = (
        mask.bitwiseAND(_FIRST_WEEK_MASK << 7 * week) for week in range(PERIOD_WEEKS)
    )
    return sum((week != 0).cast("int") for week in week_masks)
