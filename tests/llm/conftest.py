"""Shared document fixtures for the corpus tests."""

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """A corpus with nulls, blank and very long texts, ties, duplicates and column name clashes."""
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    return write_documents(docs, tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """A corpus with an empty documents table."""
    return write_documents(
        documents(spark, []), tmp_path_factory.mktemp("empty_corpus")
    )


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample"])
def corpus(request) -> str:
    """Parametrize a test over the edge-case, empty and realistic corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_rows(spark, corpus) -> list[tuple]:
    """The ``doc_id`` and ``text`` of each row of the corpus."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
