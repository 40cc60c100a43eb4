"""Tokenize text word by word, with caching so a task encodes each distinct word only once."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from signalbox.llm.arrays import bytes_to_arrow, flatten_bytes
from signalbox.llm.tasks import cache_per_worker
from signalbox.llm.word_cache import WordCache

ID_DTYPE = np.dtype("<i4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Latin, Greek and Cyrillic letters, whose normalization is context-independent.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Sample text covering every type of boundary that `word_starts` detects.
_PROBE_TEXT = (
    "It's one, two.  Three \n\nof the 45 e.g. U.S.A., naïve\n (école) a,b end.\n"
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where GPT-2-style tokenizers always start a new token.

    These are the last space or newline before a visible character, and any period or comma that
    follows a letter.
    """
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    pre_punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    space_offsets = space_offsets[_IS_VISIBLE[data[space_offsets + 1]]]
    return np.concatenate(
        [space_offsets, pre_punct_offsets[_IS_LETTER[data[pre_punct_offsets]]] + 1]
    )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """A batch of texts, losslessly split into dictionary-encoded words.

    Attributes:
        distinct: The dictionary of unique words.
        codes: The words of all texts in order, as indices into ``distinct``.
        bounds: Offsets into ``codes`` that delimit each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, find_starts: Callable[[np.ndarray], np.ndarray]
    ) -> DictionaryEncodedWords:
        """Split the texts at the byte offsets returned by ``find_starts``."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_starts(data)] = True
        # Ignore a boundary before a text's last byte: it may depend on the next text's first byte.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_arrow(data, word_offsets, pa.string()).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


class WordEncoder:
    """Encodes full texts using a function that maps a word to its token ids."""

    def __init__(
        self, encode_word: Callable[[str], list[int]], end_id: int | None = None
    ):
        self._cache = WordCache(encode_word)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended if set."""
        words = DictionaryEncodedWords.of(texts, word_starts)
        data, word_offsets = flatten_bytes(
            self._cache.look_up(words.distinct).take(words.codes)
        )
        ids = data.view(ID_DTYPE)
        offsets = word_offsets[words.bounds] // ID_DTYPE.itemsize
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> Callable[[], WordEncoder]:
    """Return a factory for per-worker encoders that use a ``tokenizers`` file and append ``end_id``.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.

    Raises:
        ValueError: If word-by-word encoding differs from encoding the full text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    probe_ids = WordEncoder(_make_word_tokenizer(tokenizer))(pa.array([_PROBE_TEXT]))
    if (
        probe_ids[0].as_py()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{tokenizer_path} does not split texts at spaces and punctuation"
        )

    def build_encoder(serialized: str) -> WordEncoder:
        return WordEncoder(_make_word_tokenizer(_load_tokenizer(serialized)), end_id)

    return cache_per_worker(spark, build_encoder, tokenizer_json)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_word_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a function that maps a word to its token ids.

    Most words are a space followed by plain letters and form a single pre-token. A fast path passes
    these directly to the model, using a per-character table of normalizer and pre-tokenizer output.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def encode_full_pipeline(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or not all(token.special for token in added_tokens):
        return encode_full_pipeline

    char_map = {
        ord(char): "".join(pre_tokenize(char)) for char in (" ", *_PLAIN_LETTERS)
    }
    probe_words = {letter: f" {letter}a{letter}" for letter in _PLAIN_LETTERS}
    safe_letters = [
        char
        for char, word in probe_words.items()
        if pre_tokenize(word) == [word.translate(char_map)]
    ]
    if not safe_letters:
        return encode_full_pipeline
    is_plain = re.compile(f" ?[{''.join(safe_letters)}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if is_plain(word):
            return [token.id for token in tokenize(word.translate(char_map))]
        return encode_full_pipeline(word)

    return encode
