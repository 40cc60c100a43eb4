"""Test scaled fingerprint sketches against the exact containment of shingle sets."""

import pytest
from pyspark.sql.functions import col

from signalbox.llm.documents import read_documents
from signalbox.llm.fingerprints import (
    format_fingerprint,
    containment,
    containment_in_corpus,
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
)
from signalbox.operators.relational import literal_rows
from tests.llm.support import to_multiset, documents, physical_plan, generate_text


def words(text):
    return tuple((text or "").lower().encode().split())


def shingles(text):
    tokens = words(text)
    return {tokens[n : n + 5] for n in range(max(len(tokens) - 4, bool(tokens)))}


def estimate_containment(spark, pairs, **options):
    pairs_df = literal_rows(spark, pairs, "part string, whole string")
    sketches = (fingerprint(col(name), **options) for name in pairs_df.columns)
    return [score for (score,) in pairs_df.select(containment(*sketches)).collect()]


def test_unscaled_sketch_has_one_hash_per_shingle(spark, corpus, corpus_rows):
    sketches_df = fingerprint_documents(read_documents(spark, corpus), scale=1)
    assert "Python" not in physical_plan(
        sketches_df
    ) and "Exchange" not in physical_plan(sketches_df)
    rows = sketches_df.select(
        "doc_id", "fingerprint.hashes", format_fingerprint(col("fingerprint"))
    ).collect()
    assert to_multiset(
        (doc_id, len(hashes)) for doc_id, hashes, _ in rows
    ) == to_multiset((doc_id, len(shingles(text))) for doc_id, text in corpus_rows)
    assert len({formatted for _, _, formatted in rows}) == len(
        {words(t) for _, t in corpus_rows}
    )


def test_scaled_sketch_equals_hashes_below_threshold(spark):
    docs_df = documents(spark, [(1, generate_text(1, 4_000))])
    full, scaled = (
        fingerprint_documents(docs_df, scale=n).first().fingerprint.hashes
        for n in (1, 8)
    )
    assert scaled == [h for h in full if h < 2**60]
    assert len(scaled) == pytest.approx(len(full) / 8, rel=0.15)


def test_containment_with_very_different_text_lengths(spark):
    passage = generate_text(1, 300)
    book = generate_text(2, 20_000)
    half_overlapping = f"{generate_text(3, 2_000)} {generate_text(2, 2_000)}"
    pairs = [(passage, f"{book} {passage.upper()}"), (f"{book} {passage}", passage)]
    pairs += [(half_overlapping, book), (passage, book)]
    exact = [
        len(shingles(part) & shingles(whole)) / len(shingles(part))
        for part, whole in pairs
    ]
    assert estimate_containment(spark, pairs, scale=1) == exact
    scaled = estimate_containment(spark, pairs)
    assert scaled == pytest.approx(exact, abs=0.05) and (scaled[0], scaled[3]) == (1, 0)


def test_empty_sketches_match_only_when_words_are_equal(spark):
    pairs = [
        (None, ""),
        ("a b", "A\nb"),
        ("a b", "c d"),
        ("", "a b"),
        (generate_text(1), None),
    ]
    assert estimate_containment(spark, pairs, scale=2**40) == [1, 1, 0, 0, 0]


def test_merged_sketch_covers_union_of_documents(spark):
    first, second, unseen = (generate_text(n, 2_000) for n in range(3))
    corpus_df = documents(spark, [(1, first), (2, second), (3, first), (4, None)])
    query_df = documents(
        spark, [(1, f"{first} {second}"), (2, f"{second} {unseen}"), (None, None)]
    )
    scores_df = containment_in_corpus(
        query_df, merge_fingerprints(fingerprint_documents(corpus_df))
    )
    assert dict(scores_df.collect()) == pytest.approx({1: 1, 2: 0.5, None: 0}, abs=0.05)
