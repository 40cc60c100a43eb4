"""Range partitioning and sorting of large tables before writing.

Spark's shuffle compresses row-oriented data, which leaves feed rows several times larger than in
Parquet. This module shuffles the rows for each target partition as compressed columnar blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from signalbox.limits import max_group_rows, num_sort_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLES_PER_TASK = 100
_CHUNK_BYTES = 32 << 20


def range_sort(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort rows in ascending order of string or integer columns.

    ``row_count`` may be approximate. The input is read twice because the range boundaries come from
    a sample; they only affect partition balance. Small tables use Spark's own range partitioning.
    """
    spark = df.sparkSession
    if row_count <= max_group_rows(spark):
        return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    fraction = min(
        1.0,
        (num_partitions or num_sort_partitions(spark, row_count))
        * _SAMPLES_PER_TASK
        / row_count,
    )
    sample = df.select(*order_by).sample(fraction, seed=0).toArrow()
    boundaries = sample.take(
        _argsort(sample)[_SAMPLES_PER_TASK::_SAMPLES_PER_TASK]
    ).to_pydict()

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            keys = chunk.select(order_by)
            sort_indices = _argsort(
                pa.concat_tables([keys, pa.table(boundaries, schema=keys.schema)])
            )
            for partition_id, indices in enumerate(
                np.split(sort_indices, np.flatnonzero(sort_indices >= len(chunk)))
            ):
                if (row_indices := indices[indices < len(chunk)]).size:
                    block = pa.array(
                        [_serialize_compressed(chunk.take(row_indices))], pa.binary()
                    )
                    yield pa.record_batch(
                        [pa.array([partition_id], pa.int32()), block], ["task", "block"]
                    )

    def deserialize_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(block.as_py()))
                yield from parquet_file.iter_batches(use_threads=False)

    blocks_df = df.mapInArrow(serialize_blocks, "task int, block binary")
    partitioned_df = blocks_df.repartitionById(len(boundaries[order_by[0]]) + 1, "task")
    return partitioned_df.mapInArrow(
        deserialize_blocks, df.schema
    ).sortWithinPartitions(*order_by)


def _argsort(keys: pa.Table) -> np.ndarray:
    """Return stable sort indices that match Spark's ascending order (nulls first)."""
    columns = {}
    for i, column in enumerate(keys.columns):
        columns.update({f"known{i}": column.is_valid(), f"value{i}": column})
    return pc.sort_indices(
        pa.table(columns), [(name, "ascending") for name in columns]
    ).to_numpy()


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into size-bounded tables, large enough for their blocks to compress well."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()
