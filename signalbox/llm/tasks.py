"""Helpers for running Python tasks with bounded memory and checkpointing with bounded disk use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count

from signalbox.llm.arrays import run_offsets
from signalbox.scratch import materialize_with_metric

Built = TypeVar("Built")

SLICE_SIZE = 1 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The default batch size is 10,000 rows or 64 MB, and each task holds several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 4 * SLICE_SIZE)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list column into row slices of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(end_offsets // size).tolist())
    )


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or list column in small slices."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for row_slice in iter_slices(column):
                yield func(column[row_slice])

    return arrow_udf(apply_in_slices, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows, except the last."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to shared storage and return the checkpointed DataFrame and its row count.

    Losing an executor then does not force earlier steps to be recomputed. Upstream shuffle files
    are deleted immediately rather than at a later garbage collection, so only one step's shuffle
    files are on disk at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_with_metric(df, count("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
