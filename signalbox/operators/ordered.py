"""Lag, lead and running aggregates over ordered groups of any size.

A regular window processes each group in one task. :func:`with_running_aggregates` can instead
range-partition the rows into even slices, apply the window within each slice, and combine the
results using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nvl,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from signalbox.limits import max_group_rows
from signalbox.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the preceding or following rows, excluding the current row.

    Attributes:
        value: The input expression to aggregate.
        scan: Applies the window function to a value.
        summary: Aggregates a value over one slice, given the rows' sort key.
        merge: Combines the result within a slice with the result from other slices.
        backwards: Whether ``scan`` expects descending order.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    backwards: bool = False

    def over(
        self, value: Column, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression for the given grouping and sort columns."""
        direction = desc if self.backwards else asc
        return self.scan(
            value, Window.partitionBy(*group_by).orderBy(*map(direction, order_by))
        )


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of these columns from the previous row, or null on a group's first row."""
    return RunningAggregate(
        struct(*columns), lambda value, window: lag(value).over(window), max_by
    )


def next_row(*columns: str) -> RunningAggregate:
    """Return a struct of these columns from the next row, or null on a group's last row."""
    return RunningAggregate(
        struct(*columns), lambda value, window: lead(value).over(window), min_by
    )


def last_known(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(
        value, _over_preceding_rows(_last_non_null), _ignore_nulls(max_by)
    )


def next_known(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return RunningAggregate(
        value,
        _over_preceding_rows(_last_non_null),
        _ignore_nulls(min_by),
        backwards=True,
    )


def first_before(value: Column) -> RunningAggregate:
    """Return the group's first value, or null on the first row. ``value`` must not be null."""
    return RunningAggregate(
        value,
        _over_preceding_rows(first),
        min_by,
        lambda local, carry: nvl(carry, local),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null if there is none."""
    return RunningAggregate(
        value, _over_preceding_rows(F.max), lambda value, _: F.max(value), greatest
    )


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over the preceding rows, or null if there is none."""
    return RunningAggregate(
        value, _over_preceding_rows(F.min), lambda value, _: F.min(value), least
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""

    def scan(value: Column, window: WindowSpec) -> Column:
        return coalesce(_over_preceding_rows(F.sum)(value, window), lit(0))

    return RunningAggregate(
        value, scan, lambda value, _: F.sum(value), lambda local, carry: local + carry
    )


def row_index() -> RunningAggregate:
    """Return the row's zero-based index within its group."""
    return sum_before(lit(1))


def estimate_max_group_size(rows: DataFrame, group_by: Sequence[str]) -> int:
    """Return a tight upper bound on group size. Triggers one count over the grouping columns."""
    # Hashes are cheaper to count than ids, and a collision can only overestimate a group's size.
    group_sizes_df = rows.groupBy(xxhash64(*group_by)).count()
    largest_group = group_sizes_df.orderBy(desc("count")).first()
    return largest_group["count"] if largest_group else 0


def has_large_group(rows: DataFrame, group_by: Sequence[str]) -> bool:
    """Return whether any group is too large for one task."""
    return estimate_max_group_size(rows, group_by) > max_group_rows(rows.sparkSession)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    sliced: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by ``group_by`` and sorted by ``order_by``.

    The sort key must be unique within a group. Set ``sliced`` unless the groups are known to be
    small (see :func:`has_large_group`); the result is the same either way.
    """
    if not sliced:
        return rows.withColumns(
            {
                name: agg.over(agg.value, group_by, order_by)
                for name, agg in aggregates.items()
            }
        )

    # Range boundaries can differ between evaluations, so materialize to keep the slices stable.
    partitioned_df = rows.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    slices_df = materialize(partitioned_df).withColumn("_group", struct(*group_by))
    slice_key = ["_group", "_slice"]

    summaries_df = slices_df.groupBy(*slice_key).agg(
        *(
            agg.summary(agg.value, struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry = struct(
        *(
            agg.over(col(name), ["_group"], ["_slice"]).alias(name)
            for name, agg in aggregates.items()
        )
    )
    joined_df = slices_df.join(
        summaries_df.select(*slice_key, carry.alias("_carried")), slice_key
    )
    merged_columns = {
        name: agg.merge(agg.over(agg.value, slice_key, order_by), col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return joined_df.withColumns(merged_columns).drop(*slice_key, "_carried")


def _over_preceding_rows(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    def scan(value: Column, window: WindowSpec) -> Column:
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return scan


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _ignore_nulls(
    agg_func: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda value, sort_key: agg_func(value, when(value.isNotNull(), sort_key))
