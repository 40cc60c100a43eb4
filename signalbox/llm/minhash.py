"""MinHash signatures and LSH banding for finding candidate near-duplicate lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalbox.llm.arrays import (
    bytes_to_arrow,
    flatten_bytes,
    has_equal_neighbour,
    parent_indices,
    run_offsets,
    splitmix64,
)
from signalbox.llm.shingles import Shingles
from signalbox.llm.tasks import coalesce_batches, iter_slices

ENTRIES_PER_PARTITION = 250_000
CHARS_PER_BATCH = 1 << 17

_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("line_id", "<i8")])
_LINES_PER_BATCH = 20_000
_EMPTY_BIN = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with Jaccard similarity ``s`` shares a bucket with probability
    ``1 - (1 - s ** band_hashes) ** bands``: by default 0.996 at 0.8, and over 0.9999 at 0.85.

    Attributes:
        threshold: Minimum Jaccard similarity between two lines' shingle sets.
        shingle_chars: Shingle length in characters. A shorter line is a single shingle.
        bands: Number of LSH bands. Each line is assigned to one bucket per band.
        band_hashes: Number of MinHash values combined into each bucket key.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 24
    band_hashes: int = 7

    def buckets(self, lines: list[str]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per line and one column per band."""
        num_bins = self.bands * self.band_hashes
        weights = splitmix64(np.arange(1, num_bins + 1)) | np.uint64(1)
        weighted = self._signatures(Shingles(lines, self.shingle_chars)) * weights
        return splitmix64(
            weighted.reshape(len(lines), self.bands, -1).sum(axis=2)
        ).view(np.int64)

    def _signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute one-permutation MinHash with optimal densification (Shrivastava, 2017).

        Each shingle is hashed once into a single bin, and each bin keeps its minimum hash. An
        empty bin copies the value of the first non-empty bin in its own probe sequence.
        """
        num_bins = len(self._borrowing_order)
        hashes = shingles.hashes()
        slots = ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
        slots += parent_indices(shingles.bounds) * num_bins
        min_hashes = np.full((len(shingles.bounds) - 1) * num_bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, slots, hashes.astype(np.uint32) >> 1)

        signatures = min_hashes.copy()
        empty_slots = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bin_indices = empty_slots % num_bins
        for probe_offsets in self._borrowing_order:
            if not len(empty_slots):
                break
            signatures[empty_slots] = probed = min_hashes.take(
                empty_slots + probe_offsets.take(bin_indices)
            )
            still_empty = np.flatnonzero(probed == _EMPTY_BIN)
            empty_slots = empty_slots.take(still_empty)
            bin_indices = bin_indices.take(still_empty)
        return signatures.reshape(-1, num_bins)

    @cached_property
    def _borrowing_order(self) -> np.ndarray:
        """Relative probe offsets for densification, indexed by attempt and bin."""
        num_bins = self.bands * self.band_hashes
        sort_keys = splitmix64(np.arange(num_bins * num_bins)).reshape(
            num_bins, num_bins
        )
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)


def find_candidate_buckets(
    lines: DataFrame,
    line_count: int,
    similarity: LineSimilarity,
    entries_per_cell: int = ENTRIES_PER_PARTITION,
) -> DataFrame:
    """Return the ``(bucket, line_id)`` rows of every bucket with at least two distinct lines.

    Nearly all buckets hold a single line, so entries are packed as binary, 16 bytes each, to avoid
    creating a row per entry. They are shuffled to logical partitions of bounded size (*cells*),
    each of which is sorted to find bucket collisions.
    """
    num_cells = max(1, ceil(line_count * similarity.bands / entries_per_cell))
    # Sorting makes duplicate lines adjacent and keeps packing deterministic across task retries.
    sorted_df = lines.select("line_id", "line").sortWithinPartitions("line_id")
    partition_fn = partial(_partition_entries, similarity=similarity, cells=num_cells)
    packed_df = sorted_df.mapInArrow(partition_fn, "cell long, entries binary")
    return (
        packed_df.groupBy("cell")
        .applyInArrow(_find_bucket_collisions, "bucket long, line_id long")
        .distinct()
    )


def _entries(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield ``(bucket, line_id)`` per band and distinct line. Input must be sorted by ``line_id``."""
    previous_id = None
    for batch in batches:
        ids = batch["line_id"].to_numpy()
        run_starts = run_offsets(ids)[:-1]
        batch = batch.take(run_starts[ids[run_starts] != previous_id])
        previous_id = ids[-1]
        for row_slice in iter_slices(batch["line"], CHARS_PER_BATCH):
            buckets = similarity.buckets(batch["line"][row_slice].to_pylist())
            line_ids = np.repeat(
                batch["line_id"][row_slice].to_numpy(), similarity.bands
            )
            yield pa.record_batch([buckets.ravel(), line_ids], _ENTRY_DTYPE.names)


def _partition_entries(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity, cells: int
) -> Iterator[pa.RecordBatch]:
    """Pack entries by cell, hash-partitioning one entry per bucket from each coalesced batch.

    Entries that already collide within the batch are also sent together to a cell chosen by a
    salted key, where the collision is detected. This spreads a skewed bucket across all cells.
    """
    for table in coalesce_batches(
        _entries(batches, similarity), _LINES_PER_BATCH * similarity.bands
    ):
        order = np.argsort(table["bucket"].to_numpy())
        buckets, ids = (table[name].to_numpy()[order] for name in _ENTRY_DTYPE.names)
        run_starts = run_offsets(buckets)[:-1]
        collision_indices = np.flatnonzero(has_equal_neighbour(buckets))
        cell_ids = (
            np.concatenate(
                [buckets[run_starts], buckets[collision_indices] ^ ids.sum()]
            )
            % cells
        )
        order = np.argsort(cell_ids.astype(np.min_scalar_type(cells)), kind="stable")
        output_indices = np.concatenate([run_starts, collision_indices])[order]
        cell_ids = cell_ids[order]
        entries = np.rec.fromarrays(
            [buckets[output_indices], ids[output_indices]], dtype=_ENTRY_DTYPE
        )
        offsets = run_offsets(cell_ids)
        packed = bytes_to_arrow(
            entries.view(np.uint8), offsets * _ENTRY_DTYPE.itemsize, pa.binary()
        )
        yield pa.record_batch([cell_ids[offsets[:-1]], packed], ["cell", "entries"])


def _find_bucket_collisions(cell: pa.Table) -> pa.Table:
    entries = flatten_bytes(cell["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    order = np.argsort(entries["bucket"])
    buckets = entries["bucket"][order]
    ids = entries["line_id"][order]
    is_collision = (buckets[1:] == buckets[:-1]) & (ids[1:] != ids[:-1])
    repeated_indices = np.flatnonzero(has_equal_neighbour(buckets))
    collision_indices = repeated_indices[
        np.isin(buckets[repeated_indices], buckets[1:][is_collision])
    ]
    return pa.table(
        [buckets[collision_indices], ids[collision_indices]], _ENTRY_DTYPE.names
    )
