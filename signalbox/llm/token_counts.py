"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass over the matches
tracks only the best score and its token count, so no backpointers or backtracking are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from signalbox.llm.arrays import lengths_to_offsets, flatten_bytes
from signalbox.llm.documents import doc_id, document_text
from signalbox.llm.tasks import make_batched_udf, cache_per_worker, use_small_batches
from signalbox.llm.tokenizing import DictionaryEncodedWords
from signalbox.llm.word_cache import VALUE_DTYPE, WordCache

# SentencePiece's space marker, and the penalty it subtracts from the minimum score for unknowns.
SPACE_SYMBOL = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each document using a SentencePiece model file.

    Text is normalized with the model's rules and segmented as a unigram model; see
    :class:`UnigramCounter` for tie-breaking and unknown characters. BPE models are treated the same
    way, so their counts do not reflect BPE merges. Null or empty text has zero tokens.
    Returns one row per input row, without a shuffle.
    """
    use_small_batches(docs.sparkSession)
    get_counter = cache_per_worker(
        docs.sparkSession, model_counter, Path(model_path).read_bytes()
    )
    count_udf = make_batched_udf(lambda texts: get_counter()(texts), "long")
    return docs.select(doc_id(), count_udf(document_text()).alias("n_tokens"))


def model_counter(model: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts tokens in raw texts using a serialized SentencePiece model."""
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id).replace(SPACE_SYMBOL, " "): processor.get_score(
            piece_id
        )
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    counter = UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, piece_ids))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        normalized = [
            processor.normalize(text).replace(SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        ]
        return counter.count_all(pa.array(normalized, pa.string()))

    return count_batch


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of normalized text.

    Ties between paths ending at the same position go to the longest final piece, matching the
    ``tokenizers`` library. An out-of-vocabulary character may be treated as unknown. With
    ``byte_fallback`` it counts as one token per byte; otherwise consecutive unknowns are one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._cache = WordCache(lambda word: [self.count(word)])
        self._pieces = ahocorasick.Automaton()

        # A byte pair is a guaranteed token boundary if no piece or run of unknowns can span it.
        self._divides = np.zeros((256, 256), bool)
        self._divides[:, [ord(char) for char in self._characters if char.isascii()]] = (
            True
        )
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
            piece_bytes = list(piece.encode())
            self._divides[piece_bytes[:-1], piece_bytes[1:]] = False
        self._pieces.make_automaton()

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text by splitting at guaranteed boundaries and summing the counts."""
        words = DictionaryEncodedWords.of(
            texts, lambda data: np.flatnonzero(self._divides[data[:-1], data[1:]]) + 1
        )
        counts = flatten_bytes(self._cache.look_up(words.distinct))[0].view(
            VALUE_DTYPE
        )[words.codes]
        return pa.array(np.diff(lengths_to_offsets(counts)[words.bounds]))

    def count(self, text: str) -> int:
        """Count the tokens in a single text."""
        best_scores = [0.0] + [-inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()

        # Matches are ordered by end position, longest first, which determines tie-breaking.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = [
                (i, (1, None))
                for i, char in enumerate(text)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        for last_index, (length, score) in matches:
            end = last_index + 1
            start = end - length
            path_score = best_scores[start] + (
                self._unknown_score if score is None else score
            )
            if path_score <= best_scores[end]:
                continue
            if score is not None:
                increment = 1
            elif self._byte_fallback:
                increment = len(text[last_index].encode())
            else:
                increment = start not in unknown_ends
                unknown_ends.add(end)
            best_scores[end], counts[end] = path_score, counts[start] + increment
        return counts[-1]
