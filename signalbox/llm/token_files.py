"""Read and write token ids as ORC files sorted by ``doc_id``.

ORC stores the ids with integer run-length encoding, in stripes that tasks read in parallel.
Because the files are sorted, stripe statistics and row indexes can prune document range scans,
and Bloom filters on ``doc_id`` skip non-matching row groups in point lookups.

A dataset directory contains ``tokens``, with one file per shard, and ``manifest``, with each
shard's global token offset. The manifest is written last, so only complete datasets are readable.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from signalbox.llm.arrays import flatten_lists
from signalbox.llm.documents import doc_id, document_key, document_text
from signalbox.llm.tasks import make_batched_udf, iter_slices, use_small_batches
from signalbox.llm.tokenizing import ID_DTYPE, make_encoder_factory

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, n_documents long, n_tokens long, shard_start long"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1_000,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new directory.

    Null or empty text is stored as just ``end_id``. Null document ids sort last, documents with
    the same id are ordered by text hash, and duplicate rows are preserved. Writes at most
    ``spark.sql.shuffle.partitions`` shards.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    get_encoder = make_encoder_factory(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids = get_encoder()(batch["text"][row_slice])
                offsets = token_ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full(len(token_ids), shard_id, np.int32),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )
                tokens_written += offsets[-1]

    # Sort before tokenizing, or range partition sampling would tokenize everything twice. The
    # input partition id is the last sort key so that duplicate rows can spread across shards.
    sort_cols = ("key.order", "key.digest", "origin")
    keyed_docs = docs.select(
        doc_id(), document_text(), document_key(), spark_partition_id()
    )
    keyed_docs = keyed_docs.toDF("doc_id", "text", "key", "origin")
    shards = (
        keyed_docs.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.row.count": 10 * row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(**orc_options).orc(
        f"{dataset_dir}/tokens"
    )

    shard_sizes = _read_tokens(spark, dataset_dir).groupBy("shard")
    shard_sizes = shard_sizes.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.withColumn("shard_start", shard_start).write.orc(
        f"{dataset_dir}/manifest"
    )


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Only the manifest (two values per
    shard) is broadcast; the token ids are not shuffled.
    """
    shard_starts = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .orc(f"{dataset_dir}/manifest")
        .select("shard", "shard_start")
    )
    global_offset = (col("shard_start") + col("shard_offset")).alias("start")
    joined = _read_tokens(spark, dataset_dir).join(broadcast(shard_starts), "shard")
    return joined.select("doc_id", global_offset, "n_tokens", "token_ids")


def ids_crc32(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of each id list, encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.astype(ID_DTYPE, copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return make_batched_udf(compute_checksums, "long")(token_ids)


def _read_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{dataset_dir}/tokens")
