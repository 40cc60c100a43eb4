"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    RankQueue,
    decode_ids,
    merge,
    read_ranks,
    text_encoder,
    token_table,
)
from signalbox.llm.jobs import bpe_round_trip
from signalbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import to_multiset, generate_text

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,'!1aéж漢😀", "  ", "'s", "'ll", " the", "́"]


def reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return reference_encoding(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return text_encoder(ranks)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, corpus_rows, library):
    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text)
        serialized_ids = ",".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(sha256(value.encode()).hexdigest() for value in (serialized_ids, text)),
        )

    expected = [build_expected_row(doc_id, text or "") for doc_id, text in corpus_rows]
    assert to_multiset(bpe_round_trip(spark, corpus)) == to_multiset(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_mixed_whitespace_and_scripts_match_tiktoken(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    piece=st.text("ab", min_size=1, max_size=40),
)
def test_merge_handles_new_pairs_with_lower_rank(tokens, piece):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + 97 * index for index, token in enumerate(tokens)}
    token_ids = merge(piece.encode(), ranks, RankQueue(max(ranks.values()) + 1))
    assert token_ids == reference_encoding(ranks).encode_ordinary(piece)


def test_very_long_pre_token_matches_tiktoken(encoder, library):
    text = generate_text(1, 30_000).replace(" ", "")
    assert encoder(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_decode_treats_null_as_empty_and_rejects_unknown_ids():
    vocab = token_table({b"\xc3": 0, b"\xa9": 2})
    token_ids = pa.array([[0, 2], None, [], [0]], pa.list_(pa.int32()))
    assert decode_ids(token_ids, vocab).to_pylist() == ["é".encode(), b"", b"", b"\xc3"]
    for unknown_id in (1, 3, -1):
        with pytest.raises(IndexError):
            decode_ids(pa.array([[unknown_id]]), vocab)
