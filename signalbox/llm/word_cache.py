"""A cache of per-word integer results, backed by fixed-size flat arrays.

An entry takes about 50 bytes, compared with over three times that in a ``dict``. Lookups are
vectorized over a column of words and create no Python objects for cache hits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalbox.llm.arrays import (
    bytes_to_arrow,
    hash_prefix_suffix,
    flatten_bytes,
    flatten_lists,
)

VALUE_DTYPE = np.dtype("<i4")

MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_WORD_LENGTH = 64

# Average allocation per entry: text bytes, result bytes and hash table slots.
_TEXT_BYTES, _RESULT_BYTES, _SLOTS = 16, 24, 2


class WordCache:
    """Memoizes ``compute`` for a bounded number of short words.

    Hash matches are verified against the stored word, so collisions never give wrong results. A
    full cache evicts its newer half, because frequent words tend to appear first.
    """

    def __init__(
        self, compute: Callable[[str], list[int]], capacity: int = MAX_CACHED_WORDS
    ):
        self._compute = compute
        self._words = _ByteArena(capacity, capacity * _TEXT_BYTES)
        self._results = _ByteArena(capacity, capacity * _RESULT_BYTES)
        self._hashes = np.zeros(capacity, np.uint32)
        # Entry 0 is the empty word, used as the sentinel for a free slot.
        self._slots = np.zeros(capacity * _SLOTS, np.int32)
        self._entries = 1

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's result as packed 32-bit integers. Words must be non-empty."""
        keys = words.cast(pa.binary())
        data, offsets = flatten_bytes(keys)
        hashes = hash_prefix_suffix(data.tobytes(), offsets[:-1], offsets[1:])
        slots = self._probe(hashes)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), keys).to_numpy(
            zero_copy_only=False
        )
        cached = self._results.take(entries)
        miss_indices = np.flatnonzero(is_miss)
        computed = self._computed(words.take(miss_indices))

        is_cacheable = np.diff(offsets)[miss_indices] <= MAX_CACHED_WORD_LENGTH
        insert_indices = miss_indices[is_cacheable]
        self._add(
            keys.take(insert_indices),
            computed.filter(is_cacheable),
            hashes[insert_indices],
            slots[insert_indices],
        )

        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return (
            pa.concat_arrays([cached, computed])
            .take(result_indices)
            .cast(pa.large_binary())
        )

    def _computed(self, words: pa.Array) -> pa.Array:
        results = list(map(self._compute, words.to_numpy(zero_copy_only=False)))
        values, offsets = flatten_lists(pa.array(results, pa.list_(pa.int32())))
        data = values.astype(VALUE_DTYPE, copy=False).view(np.uint8)
        return bytes_to_arrow(data, offsets * VALUE_DTYPE.itemsize, pa.binary())

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's matching slot, or the next free slot, by linear probing."""
        slots = hashes.astype(np.intp) % len(self._slots)
        pending = np.arange(len(hashes))
        while len(pending):
            entries = self._slots[slots[pending]]
            pending = pending[
                (entries != 0) & (self._hashes[entries] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _add(
        self, words: pa.Array, results: pa.Array, hashes: np.ndarray, slots: np.ndarray
    ) -> None:
        """Insert the words if they fit; otherwise skip them and evict the cache's newer half."""
        start = self._entries
        end = self._entries + len(words)
        if self._words.put(start, words) and self._results.put(start, results):
            self._hashes[start:end], self._slots[slots] = hashes, np.arange(start, end)
            self._entries = end
        else:
            self._entries = (start + 1) // 2
            self._slots[self._slots >= self._entries] = 0


class _ByteArena:
    """Indexed byte strings stored contiguously in a fixed-size buffer. Entry 0 is empty."""

    def __init__(self, capacity: int, size: int):
        self._data = np.zeros(size, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._count = 1

    def put(self, start_index: int, values: pa.Array) -> bool:
        """Overwrite entries from ``start_index`` onward, or return False if the values don't fit."""
        data, offsets = flatten_bytes(values)
        byte_offset = int(self._bounds[start_index])
        new_count = start_index + len(values)
        if new_count >= len(self._bounds) or byte_offset + len(data) > len(self._data):
            return False
        self._data[byte_offset : byte_offset + len(data)] = data
        self._bounds[start_index : new_count + 1], self._count = (
            byte_offset + offsets,
            new_count,
        )
        return True

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return copies of the byte strings at the given indices."""
        return bytes_to_arrow(
            self._data, self._bounds[: self._count + 1], pa.binary()
        ).take(indices)
