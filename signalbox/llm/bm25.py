"""Term hashing and a BM25 inverted index over one shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from signalbox.llm.arrays import (
    hash_prefix_suffix,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# One posting per distinct term in a document: its 32-bit hash and term frequency.
POSTING_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

QUERY_TERMS = 32

# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return a flat array of term hashes with per-document offsets.

    A word is a run of ASCII letters, digits and non-ASCII characters. Its term is a hash of its
    length and its first and last eight bytes, after ASCII lowercasing.
    """
    data, text_offsets = flatten_bytes(texts)
    normalized = np.insert(data, text_offsets[:-1], 0).tobytes().translate(
        _CASE_FOLD_TABLE
    ) + bytes(1)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return hash_prefix_suffix(normalized, starts, ends), offsets


def build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of postings for all texts, with per-document offsets."""
    terms, word_offsets = extract_terms(texts)
    keys = np.sort(parent_indices(word_offsets).astype(np.uint64) << 32 | terms)
    key_offsets = run_offsets(keys)
    postings = np.empty(len(key_offsets) - 1, POSTING_DTYPE)
    postings["term"], postings["count"] = keys[key_offsets[:-1]], np.diff(key_offsets)
    return postings, np.searchsorted(key_offsets, word_offsets)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring.

    Attributes:
        documents: Total document count.
        words: Total word count.
        frequencies: Document frequencies, bucketed by term hash modulo the length of this array.
    """

    documents: int
    words: int
    frequencies: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency, which is always positive."""
        doc_freqs = np.minimum(
            self.frequencies[terms % len(self.frequencies)], self.documents
        )
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """An inverted index that retrieves documents, numbered from 0, without replacement."""

    def __init__(
        self, postings: np.ndarray, offsets: np.ndarray, stats: CorpusStatistics
    ):
        self._bounds = offsets
        self._unused = np.ones(len(offsets) - 1, bool)
        doc_indices = parent_indices(offsets)
        term_freqs = postings["count"]
        keys = postings["term"].astype(np.uint64) << 32 | np.arange(
            len(postings), dtype=np.uint64
        )
        keys.sort()
        term_order = keys.astype(np.uint32).astype(np.intp)
        terms = keys >> 32
        term_offsets = run_offsets(terms)
        self._starts = term_offsets[:-1]
        self._sizes = np.diff(term_offsets)
        self._terms = np.empty(len(postings), np.intp)
        self._terms[term_order] = parent_indices(term_offsets)

        doc_lengths = np.bincount(doc_indices, term_freqs, len(self._unused))
        length_norms = K1 * (
            1 - B + B * doc_lengths * stats.documents / max(stats.words, 1)
        )
        idf = stats.idf(terms[self._starts])
        weights = (
            idf[self._terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[doc_indices])
        )
        self._documents = doc_indices[term_order]
        self._weights = weights[term_order]
        # A term unique to one document cannot match a neighbour, so it gets zero query weight.
        self._query_weights = np.where(self._sizes[self._terms] > 1, weights, 0)

    def take_any(self) -> int | None:
        """Return the first unused document and mark it used, or None if none remain."""
        return self._take(self._unused)

    def take_neighbours(self, seed: int) -> Iterator[int]:
        """Lazily yield unused documents, best match for the seed first, marking each as used.

        The query uses the seed's highest-weighted terms. When no unused matches remain, it moves
        to the next batch of terms, and finally falls back to any unused document.
        """
        seed_slice = slice(self._bounds[seed], self._bounds[seed + 1])
        terms = self._terms[seed_slice][
            np.argsort(-self._query_weights[seed_slice], kind="stable")
        ]
        for start in range(0, len(terms), QUERY_TERMS):
            scores = self._scores(terms[start : start + QUERY_TERMS])
            while (best_doc := self._take(scores * self._unused)) is not None:
                yield best_doc
        yield from iter(self.take_any, None)

    def _scores(self, query_terms: np.ndarray) -> np.ndarray:
        hits = concat_ranges(self._starts[query_terms], self._sizes[query_terms])
        return np.bincount(
            self._documents[hits], self._weights[hits], len(self._unused)
        )

    def _take(self, scores: np.ndarray) -> int | None:
        best_doc = int(scores.argmax())
        if not scores[best_doc]:
            return None
        self._unused[best_doc] = False
        return best_doc
