"""License detection using a positional index of rare words.

Each template key phrase is indexed by its word with the highest inverse document frequency (IDF)
across templates. Occurrences of those words in a document give candidate start positions. A
candidate matches if all key phrases appear word for word near their expected offsets and enough of
the template's other words are also present.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from signalbox.llm.documents import doc_id, document_text
from signalbox.llm.license_templates import TEMPLATES, LicenseTemplate
from signalbox.llm.tasks import make_batched_udf, use_small_batches

_MATCH_SCHEMA = "struct<label string, kind string, start long, end long, score double>"
_SCAN_SCHEMA = f"struct<n_words long, matches array<{_MATCH_SCHEMA}>>"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

WordPositions = Mapping[bytes, Sequence[int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
    max_shift: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and each document's license ``matches``, sorted by position.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased.
    Each match has the template's ``label`` and ``kind``, the zero-based ``start`` and ``end`` word
    offsets spanning its key phrases, and a ``score``. Null or empty text has no words or matches.
    Produces one output row per input row, without a shuffle.

    Args:
        docs: Documents to scan.
        templates: License templates to match.
        min_score: Minimum IDF-weighted fraction of a template's words that a match must contain.
        max_shift: Maximum distance, in words, between a word's actual and expected positions.
            Allows for inserted names and small edits.
    """
    use_small_batches(docs.sparkSession)
    index = LicenseIndex(templates, min_score, max_shift)
    scan_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        word_lists = map(split_words, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(
            [(len(words), index.matches(words)) for words in word_lists], scan_type
        )

    scanned_df = docs.select(
        doc_id(),
        make_batched_udf(scan_batch, _SCAN_SCHEMA)(document_text()).alias("scan"),
    )
    return scanned_df.select("doc_id", "scan.*")


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters."""
    return text.translate(_CASE_FOLD_TABLE).split()


@dataclass(frozen=True)
class _KeyPhrase:
    """A required phrase, its word offset in the template, and the index of its rarest word."""

    words: list[bytes]
    start: int
    anchor: int

    @property
    def rarest(self) -> bytes:
        return self.words[self.anchor]

    def starts_in(self, text: list[bytes], hits: Sequence[int]) -> list[int]:
        """Return the start offsets of exact phrase matches, given positions of the rarest word."""
        starts = (hit - self.anchor for hit in hits if hit >= self.anchor)
        return [
            start
            for start in starts
            if text[start : start + len(self.words)] == self.words
        ]


class LicenseIndex:
    """Inverted index of license templates, keyed by the rarest word of each key phrase."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_score: float, max_shift: int
    ):
        self._templates = templates
        self._min_score = min_score
        self._max_shift = max_shift
        self._words = [split_words(template.text.encode()) for template in templates]
        frequencies = Counter(word for words in self._words for word in set(words))
        self._idf = {
            word: log(1 + len(templates) / n) for word, n in frequencies.items()
        }
        self._phrases = [self._key_phrases(template) for template in templates]
        self._postings: dict[bytes, set[int]] = {}
        for template_id, phrases in enumerate(self._phrases):
            for phrase in phrases:
                self._postings.setdefault(phrase.rarest, set()).add(template_id)

    def matches(self, text: list[bytes]) -> list[tuple[str, str, int, int, float]]:
        """Return ``(label, kind, start, end, score)`` for every match in the tokenized text."""
        anchor_words = self._postings.keys() & text
        candidates = [
            template_id
            for template_id in set().union(*map(self._postings.get, anchor_words))
            if all(
                phrase.rarest in anchor_words for phrase in self._phrases[template_id]
            )
        ]
        if not candidates:
            return []
        positions = defaultdict(list)
        for pos, word in enumerate(text):
            if word in self._idf:
                positions[word].append(pos)
        results = {
            match
            for template_id in candidates
            for match in self._align(template_id, text, positions)
        }
        return sorted(results, key=lambda match: (match[2], match))

    def _align(
        self, template_id: int, text: list[bytes], positions: WordPositions
    ) -> Iterator[tuple]:
        """Align a template at each occurrence of its first key phrase and yield the matches."""
        template, (first_phrase, *other_phrases) = (
            self._templates[template_id],
            self._phrases[template_id],
        )
        for start in first_phrase.starts_in(text, positions[first_phrase.rarest]):
            offset, end = start - first_phrase.start, start + len(first_phrase.words)
            for phrase in other_phrases:
                hits = self._near(
                    positions[phrase.rarest], offset + phrase.start + phrase.anchor
                )
                valid_starts = [
                    pos for pos in phrase.starts_in(text, hits) if pos >= end
                ]
                if not valid_starts:
                    break
                end = valid_starts[0] + len(phrase.words)
            else:
                score = self._score(self._words[template_id], offset, positions)
                if score >= self._min_score:
                    yield template.label, template.kind, start, end, score

    def _score(
        self, words: list[bytes], offset: int, positions: WordPositions
    ) -> float:
        matched = (
            word
            for i, word in enumerate(words)
            if self._near(positions[word], offset + i)
        )
        return sum(map(self._idf.get, matched)) / sum(map(self._idf.get, words))

    def _near(self, positions: Sequence[int], expected_pos: int) -> Sequence[int]:
        start = bisect_left(positions, expected_pos - self._max_shift)
        return positions[
            start : bisect_right(positions, expected_pos + self._max_shift)
        ]

    def _key_phrases(self, template: LicenseTemplate) -> list[_KeyPhrase]:
        phrases = []
        for match in re.finditer(r"\[([^]]*)\]", template.text):
            words = split_words(match[1].encode())
            start = len(split_words(template.text[: match.start()].encode()))
            rarest = max(words, key=lambda word: (self._idf[word], len(word)))
            phrases.append(_KeyPhrase(words, start, words.index(rarest)))
        if not phrases:
            raise ValueError(f"a template of {template.label} has no key phrase")
        return phrases
