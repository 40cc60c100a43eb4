"""Vectorized character shingling and exact Jaccard similarity for batches of lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from signalbox.llm.arrays import lengths_to_offsets, parent_indices, run_offsets


class Shingles:
    """The character shingles of a batch of lines, stored contiguously and including duplicates.

    Lines are lowercased and whitespace is collapsed. A short line is padded to form one shingle.

    Attributes:
        bounds: Offsets delimiting each line's shingles.
    """

    def __init__(self, lines: Iterable[str], size: int):
        texts = [_normalize_whitespace(line.lower()).ljust(size) for line in lines]
        lengths = np.array([len(text) for text in texts])
        self._size = size
        self._points = np.frombuffer(
            "".join([*texts, " " * size]).encode("utf-32-le"), "<u4"
        )
        self._is_whole = np.ones(lengths.sum(), bool)
        self._is_whole[lengths.cumsum()[:, None] - np.arange(1, size)] = False
        self.bounds = lengths_to_offsets(lengths - (size - 1))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that depends only on its content."""
        hashes = np.zeros(len(self._is_whole), np.uint64)
        for code_points in self._letters(self._points.astype(np.uint64)):
            hashes ^= code_points
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return hashes[self._is_whole]

    def codes(self, bits: int) -> np.ndarray:
        """Encode shingles as ``bits``-bit integers, equal if and only if the shingles are."""
        ranks = np.cumsum(np.bincount(self._points) > 0) - 1
        alphabet_size = int(ranks[-1]) + 1
        codes = np.zeros(len(self._is_whole), np.int64)
        code_limit = 1
        for char_ranks in self._letters(ranks.take(self._points)):
            if code_limit * alphabet_size > 1 << bits:
                unique_codes, codes = np.unique(codes, return_inverse=True)
                code_limit = len(unique_codes)
            codes *= alphabet_size
            codes += char_ranks
            code_limit *= alphabet_size
        return codes[self._is_whole]

    def _letters(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        return (chars[n : n + len(self._is_whole)] for n in range(self._size))


class ShingleSets:
    """The set of distinct shingles for each line in a batch, indexed from 0."""

    def __init__(self, lines: list[str], size: int):
        shingles = Shingles(lines, size)
        line_bits = len(lines).bit_length()
        pairs = np.sort(
            shingles.codes(63 - line_bits) << line_bits
            | parent_indices(shingles.bounds)
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        shingle_ids = np.cumsum(np.diff(pairs >> line_bits, prepend=-1) != 0)
        pairs_by_line = np.sort((pairs & ((1 << line_bits) - 1)) << 32 | shingle_ids)
        self._members = pairs_by_line & 0xFFFFFFFF
        self._bounds = np.searchsorted(pairs_by_line, np.arange(len(lines) + 1) << 32)
        self._sizes = np.diff(self._bounds)
        self._marks = np.zeros(shingle_ids[-1] + 1, np.int32)

    def jaccard(self, line_index: int, others: slice) -> np.ndarray:
        """Return the Jaccard similarity between one line and each line in the slice ``others``."""
        query_shingles = self._members[
            self._bounds[line_index] : self._bounds[line_index + 1]
        ]
        start = self._bounds[others.start]
        end = self._bounds[others.stop]
        self._marks[query_shingles] = 1
        matches = self._marks.take(self._members[start:end])
        self._marks[query_shingles] = 0
        intersection_sizes = np.add.reduceat(
            matches, self._bounds[others] - start, dtype=np.int32
        )
        return intersection_sizes / (
            len(query_shingles) + self._sizes[others] - intersection_sizes
        )


def paired_jaccard(lines: list[str], size: int) -> np.ndarray:
    """Return the Jaccard similarity of each pair of lines: (0, 1), (2, 3) and so on."""
    shingles = Shingles(lines, size)
    code_bits = 63 - len(lines).bit_length()
    line_indices = np.arange(len(lines))
    # Each key packs (pair, shingle, side bit), so a shared shingle's keys are adjacent once sorted.
    tags = np.repeat(
        (line_indices & ~1) << code_bits | line_indices & 1, np.diff(shingles.bounds)
    )
    keys = np.sort(tags | shingles.codes(code_bits) << 1)
    changed_bits = keys ^ np.append(keys[1:], -1)
    pair_starts = shingles.bounds[:-1:2]
    intersection_sizes = np.add.reduceat(changed_bits == 1, pair_starts, dtype=np.int32)
    return intersection_sizes / (
        np.add.reduceat(changed_bits != 0, pair_starts, dtype=np.int32)
        - intersection_sizes
    )


def _normalize_whitespace(line: str) -> str:
    # Fast path: space is the only printable whitespace character, so most lines need no splitting.
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )
