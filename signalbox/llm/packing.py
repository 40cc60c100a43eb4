"""Pack related documents into fixed-length training sequences.

A first pass counts terms across the corpus. Documents are then range-partitioned into evenly sized
shards by *topic*, a MinHash of their words. Each shard builds a BM25 inverted index. The first
document in a window is its seed, and the seed's highest-scoring unused neighbours fill the window;
the document that overflows it seeds the next one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from signalbox.llm.arrays import (
    lengths_to_offsets,
    bytes_to_arrow,
    flatten_bytes,
    flatten_lists,
    splitmix64,
)
from signalbox.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    build_postings,
    extract_terms,
)
from signalbox.llm.documents import doc_id, document_key, document_text
from signalbox.llm.tasks import cache_per_worker, iter_slices, use_small_batches
from signalbox.llm.tokenizing import ID_DTYPE, WordEncoder, make_encoder_factory

WINDOW_TOKENS = 1024
SHARD_BYTES = 4 << 20

# Layout of the first-pass counter array. Its size is fixed at 10 MB regardless of corpus size.
_TERM_SLOTS, _TOPIC_BITS = 1 << 20, 18
_TERM_COUNTERS = slice(0, _TERM_SLOTS)
_TOPIC_COUNTERS = slice(_TERM_COUNTERS.stop, _TERM_COUNTERS.stop + (1 << _TOPIC_BITS))
_TOTAL_COUNTERS = slice(_TOPIC_COUNTERS.stop, _TOPIC_COUNTERS.stop + 2)

# Per-document overhead added to the text size, which caps the number of documents in a shard.
_ROW_BYTES = 512

_SHARDED_SCHEMA = "shard int, draw long, doc_id long, text string"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_bytes binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = WINDOW_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into ``window``-token sequences.

    Every token belongs to exactly one piece, and all sequences are full except the last of each
    shard. Null or empty text produces only the end id. Every row is packed, even if its id is null
    or duplicated. Ties between neighbours are broken by a document hash, so the result does not
    depend on row order.

    Returns:
        One row per piece: ``doc_id``; its ``start`` and ``length`` within the document's
        ``doc_tokens``; its ``sequence_id``, which is unique but not consecutive, and its ``offset``
        in that sequence; and ``token_bytes``, its token ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        doc_id(), document_text(), document_key()["digest"].alias("digest")
    )
    counters = _compute_corpus_counts(texts)
    get_statistics = cache_per_worker(
        spark,
        CorpusStatistics,
        *counters[_TOTAL_COUNTERS].tolist(),
        counters[_TERM_COUNTERS],
    )
    topic_offsets = spark.sparkContext.broadcast(
        lengths_to_offsets(counters[_TOPIC_COUNTERS])
    )
    get_encoder = make_encoder_factory(spark, tokenizer_path, end_id)

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_counts: Counter[int] = Counter()
        for batch in _slice_batches(batches):
            random_keys = _pseudorandom_keys(batch["digest"].to_numpy(), digest_counts)
            byte_offsets = _assign_byte_offsets(
                _compute_topic_hashes(*extract_terms(batch["text"])),
                random_keys,
                topic_offsets.value,
            )
            columns = [
                np.int32(byte_offsets // shard_bytes),
                random_keys,
                batch["doc_id"],
                batch["text"],
            ]
            yield pa.record_batch(columns, ["shard", "draw", "doc_id", "text"])

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.sort_by("draw"), get_encoder(), get_statistics(), window
        )

    # Tokenize and index after the shuffle, since text is smaller than its token ids and postings.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = texts.mapInArrow(assign_shards, _SHARDED_SCHEMA).repartitionById(
        num_partitions, "shard"
    )
    return shards.groupBy("shard").applyInArrow(pack, _PIECES_SCHEMA)


def piece_crc32() -> Column:
    """Return the unsigned CRC-32 checksum of a piece's token ids, so readers can verify them."""
    return crc32("token_bytes").alias("ids_crc32")


def _compute_corpus_counts(texts: DataFrame) -> np.ndarray:
    """Count postings per term, bytes per topic, and total documents and words in one array."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_TOTAL_COUNTERS.stop, np.int64)
        for batch in _slice_batches(batches):
            postings, offsets = build_postings(batch["text"])
            doc_bytes = np.diff(flatten_bytes(batch["text"])[1]) + _ROW_BYTES
            np.add.at(counters[_TERM_COUNTERS], postings["term"] % _TERM_SLOTS, 1)
            np.add.at(
                counters[_TOPIC_COUNTERS],
                _compute_topic_hashes(postings["term"], offsets),
                doc_bytes,
            )
            counters[_TOTAL_COUNTERS] += len(batch), int(postings["count"].sum())
        slots = np.flatnonzero(counters)
        yield pa.record_batch([slots, counters[slots]], ["slot", "amount"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slot long, amount long"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    counters = np.zeros(_TOTAL_COUNTERS.stop, np.int64)
    counters[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return counters


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _compute_topic_hashes(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine two MinHashes of each text's terms into a key that sorts similar texts together."""
    topics = np.zeros(len(offsets) - 1, np.uint64)
    has_terms = np.diff(offsets) > 0
    hash_bits = _TOPIC_BITS // 2
    for multiplier in splitmix64(np.array([1, 2])).astype(np.uint32) | 1:
        min_hashes = np.minimum.reduceat(terms * multiplier, offsets[:-1][has_terms])
        topics[has_terms] = topics[has_terms] << hash_bits | splitmix64(min_hashes) >> (
            64 - hash_bits
        )
    return topics.astype(np.intp)


def _pseudorandom_keys(digests: np.ndarray, digest_counts: Counter[int]) -> np.ndarray:
    """Return a pseudorandom key per row, updating ``digest_counts`` so duplicates' keys differ."""
    occurrence_numbers = np.empty(len(digests), np.int64)
    for i, digest in enumerate(digests.tolist()):
        occurrence_numbers[i] = digest_counts[digest] = digest_counts[digest] + 1
    return (splitmix64(digests + occurrence_numbers) >> 1).astype(np.int64)


def _assign_byte_offsets(
    topics: np.ndarray, random_keys: np.ndarray, topic_offsets: np.ndarray
) -> np.ndarray:
    """Assign each document an offset in its topic's byte range, so large topics span shards."""
    starts = topic_offsets[topics]
    return starts + random_keys % np.maximum(topic_offsets[topics + 1] - starts, 1)


def _pack_shard(
    shard: pa.Table, encoder: WordEncoder, statistics: CorpusStatistics, window: int
) -> pa.Table:
    texts = shard["text"].combine_chunks()
    tokens = pa.concat_arrays(
        [encoder(texts[row_slice]) for row_slice in iter_slices(texts)]
    )
    index = Bm25Index(*build_postings(texts), statistics)
    lengths = tokens.value_lengths().to_numpy().astype(np.int64)
    order = np.array(list(_fill_windows(index, lengths.tolist(), window)))

    doc_offsets = lengths_to_offsets(lengths[order])
    piece_offsets = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    token_ids = flatten_lists(tokens.take(order))[0].astype(ID_DTYPE, copy=False)
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(order[doc_indices]),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": lengths[order[doc_indices]],
            "sequence_id": (shard["shard"][0].as_py() << 32) + starts // window,
            "offset": starts % window,
            "token_bytes": bytes_to_arrow(
                token_ids.view(np.uint8), piece_offsets * ID_DTYPE.itemsize, pa.binary()
            ),
        }
    )


def _fill_windows(index: Bm25Index, lengths: list[int], window: int) -> Iterator[int]:
    """Yield the index of every document in a shard, in packing order."""
    filled_tokens, candidates = 0, iter(())
    while (
        doc_index := next(candidates, None) if filled_tokens else index.take_any()
    ) is not None:
        yield doc_index
        is_seed = not filled_tokens or filled_tokens + lengths[doc_index] > window
        filled_tokens = (filled_tokens + lengths[doc_index]) % window
        if is_seed:
            candidates = index.take_neighbours(doc_index)
