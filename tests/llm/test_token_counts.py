"""Test token counts against the unigram model of the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from signalbox.llm.jobs import token_counts
from signalbox.llm.token_counts import UnigramCounter
from signalbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import to_multiset


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(len(processor))
    ]
    model = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_counts_match_tokenizers_library(spark, corpus, corpus_rows, library_count):
    expected = [(doc_id, library_count(text)) for doc_id, text in corpus_rows]
    assert to_multiset(token_counts(spark, corpus)) == to_multiset(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    texts=st.lists(st.text("ab éx", max_size=20), min_size=1, max_size=4),
    byte_fallback=st.booleans(),
)
def test_ties_and_unknown_characters_match_tokenizers_library(
    scores, texts, byte_fallback
):
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_all(pa.array(texts))
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert UnigramCounter(scores, byte_fallback=True).count("abcd") == 3
