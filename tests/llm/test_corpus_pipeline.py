"""Tests for each corpus pipeline stage and for end-to-end runs on edge-case inputs."""

import numpy as np
import pytest

from corpus_pipeline import PIPELINE_STAGES, TOKENIZER, run
from signalbox.llm.documents import read_documents
from signalbox.scratch import materialize
from tests.llm.support import (
    to_multiset,
    documents,
    reference_token_ids,
    generate_paragraphs,
    generate_text,
    write_documents,
)


def stage_results(spark, folder):
    docs, results = read_documents(spark, folder), {}
    for name, stage in PIPELINE_STAGES:
        results[name] = docs = materialize(stage(spark, docs, folder))
    return results


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = {
        doc_id: generate_paragraphs(doc_id, 3, lang=("en", "de")[doc_id % 2])
        for doc_id in range(20)
    }
    footer = "\nall rights reserved"
    rows = [
        (doc_id, text + footer * (doc_id < 6), ("en", "de")[doc_id % 2])
        for doc_id, text in clean_texts.items()
    ]
    duplicate_passage = clean_texts[8].split("\n")[0]
    rows += [
        (30, " ".join(map(str, range(99))), "en"),
        (31, generate_text(31, 99, "ru"), None),
        (32, generate_text(32, 10), "en"),
        (33, f"{generate_paragraphs(33, 2)}\n{duplicate_passage} too", None),
        (34, clean_texts[10].replace("\n", " "), "en"),
    ]
    results = stage_results(spark, write_documents(documents(spark, rows), tmp_path))
    segments = results.pop("packing").orderBy("doc_id", "start").collect()
    docs_by_stage = [
        {row.doc_id: row for row in docs.collect()} for docs in results.values()
    ]

    assert [set(stage_docs) - set(clean_texts) for stage_docs in docs_by_stage] == [
        {32, 33, 34},
        {33, 34},
        {33, 34},
        {33},
    ]
    assert docs_by_stage[0][33].lang == "en"
    expected_texts = clean_texts | {33: generate_paragraphs(33, 2)}
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in docs_by_stage[-1].items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    packed_ids = np.frombuffer(
        b"".join(segment.token_bytes for segment in segments), "<u4"
    )
    assert packed_ids.tolist() == sum(
        reference_token_ids(TOKENIZER, expected_texts.values(), end_id=0), []
    )


@pytest.mark.parametrize("stage", [stage for _, stage in PIPELINE_STAGES[:2]])
def test_filter_keeps_valid_edge_case_rows_and_preserves_schema(
    spark, odd_corpus, stage
):
    docs = read_documents(spark, odd_corpus)
    filtered_docs = stage(spark, docs, odd_corpus)
    doc_ids = [row.doc_id for row in filtered_docs.collect()]
    assert filtered_docs.dtypes == docs.dtypes
    assert (
        {1, 9, 12, None, -5} <= set(doc_ids)
        and doc_ids.count(11) == 2
        and not {2, 3, 4, 8} & set(doc_ids)
    )


def test_edge_case_rows_are_packed_exactly_once(spark, odd_corpus):
    first_segments = (
        run(spark, odd_corpus)
        .filter("start = 0")
        .selectExpr("doc_id", "doc_tokens > 1")
    )
    emptied_duplicate = (2**62, False)
    assert to_multiset(first_segments) == to_multiset(
        [
            *((doc_id, True) for doc_id in (1, 9, 11, 12, 12, None, -5)),
            emptied_duplicate,
        ]
    )


def test_empty_corpus_produces_no_output(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []
