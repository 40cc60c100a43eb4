"""Aggregation of time-ordered events by place and date.

An event's dates are encoded as a ``period`` and a ``days`` bitmask. A window function would have to
shuffle and sort one row per event and date, about twenty times as many rows. Instead, Spark
shuffles and sorts the compact rows, and each task scans them once per date as NumPy arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, xxhash64

from signalbox.functions import day_bits
from signalbox.functions.day_bits import PERIOD_DAYS
from signalbox.limits import max_place_rows
from signalbox.operators.calendars import as_masks
from signalbox.scratch import materialize, materialize_with_metric

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Timelines:
    """One date's events for multiple places, concatenated into flat arrays.

    Attributes:
        columns: The event values, by column name.
        number: The zero-based timeline index of each event.
        starts: The index of each timeline's first event.
    """

    columns: Mapping[str, np.ndarray]
    number: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-event values to one value per timeline with a ufunc such as ``np.add``."""
        return ufunc.reduceat(values, self.starts, dtype=np.int64)


def summarize_timelines(
    events_df: DataFrame,
    place_columns: Sequence[str],
    order_by: Sequence[Column | str],
    summarize: Callable[[Timelines], Sequence[np.ndarray]],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per place and ``date``, with the integer measures from ``summarize``.

    All columns other than the place columns must be numeric and non-null. One task processes all
    events for a place and period, so reduce skew first, as :func:`preaggregate_skewed_places` does.
    """
    group_by = [*place_columns, "period"]
    value_columns = [
        name for name in events_df.columns if name not in (*group_by, "days")
    ]

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, group_by):
            group_ids = np.cumsum(_is_group_start(table, group_by))
            day_masks = table["days"].to_numpy()
            columns = {name: table[name].to_numpy() for name in value_columns}
            for day in range(PERIOD_DAYS):
                active_indices = np.flatnonzero(day_masks & (1 << day) != 0)
                if not active_indices.size:
                    continue
                is_first = np.diff(group_ids[active_indices], prepend=0) != 0
                timelines = Timelines(
                    {name: column[active_indices] for name, column in columns.items()},
                    np.cumsum(is_first) - 1,
                    np.flatnonzero(is_first),
                )
                keys = table.select(group_by).take(active_indices[is_first])
                results = [
                    *keys.columns,
                    np.full(len(keys), day),
                    *summarize(timelines),
                ]
                yield from pa.table(results, [*group_by, "day", *measures]).to_batches()

    schema = events_df.select(*group_by).schema
    for name in ("day", *measures):
        schema = schema.add(name, "long")
    # Sorting by a hash first resolves most comparisons without reading the ids.
    sorted_df = events_df.repartition(*group_by).sortWithinPartitions(
        xxhash64(*group_by), *group_by, *order_by
    )
    date = day_bits.date_from_offset(col("period"), col("day")).alias("date")
    return sorted_df.mapInArrow(summarize_partition, schema).select(
        *place_columns, date, *measures
    )


def find_skewed_places(counts_df: DataFrame, at_most: int) -> DataFrame | None:
    """Return places with too many events for one task and the ``tasks`` each needs, or None.

    ``counts_df`` has a place column and its ``count``. It is not evaluated if ``at_most``, a cheap
    upper bound on the total count, rules out skew.
    """
    max_rows = max_place_rows(counts_df.sparkSession)
    if at_most <= max_rows:
        return None
    places_df = counts_df.withColumn("tasks", ceil(col("count") / max_rows)).drop(
        "count"
    )
    skewed_places_df, skewed_count = materialize_with_metric(
        places_df.filter(col("tasks") > 1), count("*")
    )
    return skewed_places_df if skewed_count else None


def preaggregate_skewed_places(
    events_df: DataFrame, skewed_places_df: DataFrame | None, weight_col: str
) -> DataFrame:
    """Pre-aggregate skewed places by summing the weights of otherwise identical events per date.

    This bounds a place's row count by the seconds in a day rather than by its traffic. Each second
    is treated as a separate timeline here, which distributes the work across many tasks.
    """
    if skewed_places_df is None:
        return events_df
    events_df = materialize(events_df)
    skewed_df, non_skewed_df = (
        events_df.join(skewed_places_df, skewed_places_df.columns[0], how)
        for how in ("semi", "anti")
    )
    event_key = [
        name for name in events_df.columns if name not in (weight_col, "period", "days")
    ]
    per_calendar_df = skewed_df.groupBy(*event_key, "period", "days").agg(
        F.sum(weight_col).alias(weight_col)
    )
    per_date_df = summarize_timelines(
        per_calendar_df,
        event_key,
        [],
        lambda timelines: [timelines.reduce(np.add, timelines.columns[weight_col])],
        [weight_col],
    )
    return non_skewed_df.unionByName(as_masks(per_date_df))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_by: Sequence[str], min_rows: int = 100_000
) -> Iterator[pa.Table]:
    """Combine sorted batches into moderately sized tables without splitting any group."""
    buffer: list[pa.RecordBatch] = []
    rows_added = 0
    for batch in batches:
        buffer.append(batch)
        rows_added += len(batch)
        if rows_added >= min_rows:
            table = pa.Table.from_batches(buffer).combine_chunks()
            last_group_start = np.flatnonzero(_is_group_start(table, group_by))[-1]
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
            rows_added = 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _is_group_start(table: pa.Table, group_by: Sequence[str]) -> np.ndarray:
    """Flag rows whose grouping key differs from the previous row's, treating nulls as equal."""
    is_start = np.arange(len(table)) == 0
    for name in group_by:
        previous = table[name][:-1]
        current = table[name][1:]
        null_mismatch = pc.xor(previous.is_null(), current.is_null())
        is_start[1:] |= pc.coalesce(
            pc.not_equal(previous, current), null_mismatch
        ).to_numpy()
    return is_start
