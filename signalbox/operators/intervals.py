"""Count overlaps between recurring intervals with a sweep line, avoiding pairwise comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence, stack, when

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import DAY
from signalbox.operators.calendars import shift_dates
from signalbox.operators.timelines import (
    Timelines,
    preaggregate_skewed_places,
    summarize_timelines,
)

# Sentinel start time, in seconds, for intervals still open from the previous date.
_CARRIED_OVER = -1


def daily_overlaps(
    intervals: DataFrame, key_col: str, skewed_keys: DataFrame | None
) -> DataFrame:
    """Compute interval overlap statistics per ``key_col`` and calendar ``date``.

    Intervals are half-open, ``[start, end)``, in seconds after midnight on each date encoded by
    ``period`` and ``days``. ``skewed_keys`` lists the keys with a very large number of intervals.

    Returns:
        ``active``: the number of intervals open at any time on the date; ``opened``: those that
        started on it; ``pairs``: overlaps that started on it; ``peak``: the maximum concurrency,
        first reached from ``peak_from`` until ``peak_until`` seconds after midnight.
    """
    start = col("start")
    end = col("end")
    day_offset = col("offset")
    day_offsets = sequence(floor_div(start, DAY), floor_div(end - 1, DAY))
    open_time = greatest(start - day_offset * DAY, lit(_CARRIED_OVER))
    close_time = end - day_offset * DAY
    endpoints = stack(lit(2), open_time, lit(True), close_time, lit(False)).alias(
        "second", "opens"
    )
    events = (
        shift_dates(intervals.withColumn("offset", explode(day_offsets)), "offset")
        .select(key_col, "period", "days", endpoints)
        .withColumn("change", when(col("opens"), 1).otherwise(-1))
    )

    def compute_overlap_stats(timelines: Timelines) -> list[np.ndarray]:
        seconds = timelines.columns["second"]
        deltas = timelines.columns["change"]
        # Each timeline's deltas sum to zero, so the cumulative sum needs no reset between them.
        concurrency = np.cumsum(deltas)
        active = np.maximum(deltas, 0)
        opened = active * (seconds != _CARRIED_OVER)
        pairs = opened * (2 * concurrency - opened - 1) >> 1
        peak = timelines.reduce(np.maximum, concurrency)
        peak_indices = np.flatnonzero(concurrency == peak[timelines.number])
        first_peak_indices = peak_indices[
            np.searchsorted(peak_indices, timelines.starts)
        ]
        totals = [
            timelines.reduce(np.add, counts) for counts in (active, opened, pairs)
        ]
        return [
            *totals,
            peak,
            np.maximum(seconds[first_peak_indices], 0),
            seconds[first_peak_indices + 1],
        ]

    return summarize_timelines(
        preaggregate_skewed_places(events, skewed_keys, "change"),
        [key_col],
        ["second", "opens"],
        compute_overlap_stats,
        ["active", "opened", "pairs", "peak", "peak_from", "peak_until"],
    )
