"""Byte-level BPE encoding and decoding using a merge rank table.

Pending merges are stored in a bucket queue with one bucket per rank. A two-level bitmap tracks the
non-empty buckets, so two find-first-set operations locate the lowest rank. Even a million-byte
pre-token merges in near-linear time, whereas rescanning for the best pair would be quadratic.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalbox.llm.arrays import bytes_to_arrow, flatten_bytes, flatten_lists
from signalbox.llm.documents import doc_id, document_text
from signalbox.llm.tasks import make_batched_udf, cache_per_worker, use_small_batches
from signalbox.llm.tokenizing import WordEncoder

# The GPT-2 pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BITS = 256


def encode_documents(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per document, matching tiktoken without special tokens.

    Null or empty text yields no ids. Merges of equal rank are applied leftmost first. Produces one
    output row per input row, without a shuffle.
    """
    use_small_batches(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, text_encoder, read_ranks(ranks_path)
    )
    encode_udf = make_batched_udf(lambda texts: get_encoder()(texts), "array<int>")
    return docs.select(doc_id(), encode_udf(document_text()).alias("token_ids"))


def decode_documents(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because a token sequence can end mid-character. A null list decodes to
    empty bytes, and an id missing from the rank table fails the job.
    """
    get_table = cache_per_worker(
        encoded_df.sparkSession, token_table, read_ranks(ranks_path)
    )
    decode_udf = make_batched_udf(lambda ids: decode_ids(ids, get_table()), "binary")
    return encoded_df.withColumn("decoded", decode_udf(col("token_ids")))


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def text_encoder(ranks: Mapping[bytes, int]) -> WordEncoder:
    """Build an encoder for text columns. ``ranks`` must include all 256 single-byte tokens."""
    pre_tokenize = regex.compile(PRE_TOKEN_PATTERN).findall
    queue = RankQueue(max(ranks.values()) + 1)

    def encode_word(word: str) -> list[int]:
        return [
            rank
            for piece in pre_tokenize(word)
            for rank in merge(piece.encode(), ranks, queue)
        ]

    return WordEncoder(encode_word)


def token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup array of token bytes indexed by rank, with nulls for unused ranks."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def decode_ids(id_lists: pa.ListArray, table: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids, list_offsets = flatten_lists(id_lists)
    tokens = table.take(ids)
    if tokens.null_count:
        raise IndexError("a token id is not in the table of ranks")
    data, token_offsets = flatten_bytes(tokens)
    return bytes_to_arrow(data, token_offsets[list_offsets], pa.binary())


class RankQueue:
    """Priority queue of merge positions, ordered by rank and then by position.

    Each leaf bit marks a non-empty rank bucket, and each summary bit marks a leaf with at least
    one bit set.
    """

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * (ranks // _LEAF_BITS + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Ranks may be pushed in any order, even while draining."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            leaf = rank // _LEAF_BITS
            self._leaves[leaf] |= 1 << rank % _LEAF_BITS
            self._summary |= 1 << leaf

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest ``(rank, position)`` until the queue is empty."""
        buckets, leaves = self._buckets, self._leaves
        while summary := self._summary:
            leaf = (summary & -summary).bit_length() - 1
            bits = leaves[leaf]
            lowest_bit = bits & -bits
            rank = leaf * _LEAF_BITS + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) == 1:
                del buckets[rank]
                leaves[leaf] = bits ^ lowest_bit
                if bits == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, heappop(bucket)


def merge(piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue) -> list[int]:
    """Encode one pre-token as token ids. The queue must be empty on entry and is left empty.

    Parts form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of
    merging each part with the next; queue entries that no longer match it are stale.
    """
    get_rank = ranks.get
    push = queue.push
    size = len(piece)
    if (piece_rank := get_rank(piece)) is not None:
        return [piece_rank]

    next_starts = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, start)

    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right_start = next_starts[start]
        next_starts[start] = end = next_starts[right_start]
        pair_ranks[start] = pair_ranks[right_start] = None
        if end < size:
            prev_starts[end] = start
            pair_ranks[start] = rank = get_rank(piece[start : next_starts[end]])
            if rank is not None:
                push(rank, start)
        if start:
            prev_start = prev_starts[start]
            pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
            if rank is not None:
                push(rank, prev_start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_starts[start]]])
        start = next_starts[start]
    return ids
