"""Test language identification against brute-force phrase counts and held-out documents."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.documents import read_documents
from signalbox.llm.jobs import language_predictions
from signalbox.llm.language import identify_languages, train_language_model
from signalbox.llm.suffix_automaton import BLOCK_BYTES, TextBlocks, build_automaton
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
    write_documents,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_phrases(text, sample):
    phrase_count = 0
    for block_start in range(0, len(text), BLOCK_BYTES):
        remaining = text[block_start : block_start + BLOCK_BYTES]
        while remaining:
            match_length = max(
                n for n in range(len(remaining) + 1) if remaining[:n] in sample
            )
            remaining, phrase_count = (
                remaining[max(match_length, 1) :],
                phrase_count + 1,
            )
    return phrase_count


@settings(max_examples=100, deadline=None, database=None)
@given(
    sample=st.text("ab é", max_size=80), texts=st.lists(st.text("ab éx", max_size=40))
)
def test_automaton_finds_longest_matches(sample, texts):
    encoded = [text.encode() for text in [*texts, sample * 5]]
    counts = TextBlocks(encoded).count_phrases(build_automaton(sample.encode()))
    assert counts.tolist() == [
        reference_phrases(text, sample.encode()) for text in encoded
    ]


def test_accuracy_on_held_out_documents(spark, larger_sample):
    labels_df = read_documents(spark, larger_sample).select("doc_id", "lang")
    held_out_df = (
        language_predictions(spark, larger_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(outcomes) > 200 and sum(outcomes) / len(outcomes) >= 0.99


def test_predicts_language_unless_text_has_no_letters(spark, corpus, corpus_rows):
    rows = language_predictions(spark, corpus).collect()
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in rows)
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in rows
    ) == to_multiset(
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text or "")))
        for doc_id, text in corpus_rows
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    true_labels = {n: list(SYLLABLES)[n % 3] for n in range(60)}
    rows = [
        (n, generate_text(n, 20, lang), "xx" if is_held_out(n) else lang)
        for n, lang in true_labels.items()
    ]
    predictions_df = language_predictions(
        spark, write_documents(documents(spark, rows), tmp_path)
    )
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == true_labels


def test_imbalanced_samples_ties_and_unknown_scripts(spark):
    rows = [(n, generate_text(n), "en") for n in range(200)] + [(200, "zq", "tiny")]
    rows += [(201, generate_text(201, 80, "de"), label) for label in ("de", "de-twin")]
    model = train_language_model(documents(spark, rows), passages_per_language=150)
    texts = [generate_text("a"), generate_text("b", 80, "de"), "漢字かな交じり文"]
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    english, german, unknown = predictions_df.collect()

    assert model["en"][0] <= 150 * 403
    assert english.lang_pred == "en" and english.score > 0.3
    assert (german.lang_pred, german.score, unknown.score) == ("de", 0, 0)
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(documents(spark, rows), max_languages=3)


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text", None)])
    assert identify_languages(docs_df, train_language_model(docs_df)).first()[:3] == (
        1,
        "und",
        0,
    )
