"""Test that token files store the reference token IDs in order, with data-skipping indexes."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from signalbox.llm.jobs import token_files
from signalbox.llm.token_files import read_token_files, write_token_files
from signalbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import to_multiset, documents, reference_token_ids, physical_plan

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.usefixtures("everything_is_large")
def test_round_trip_returns_all_documents_in_order(
    spark, corpus, corpus_rows, tmp_path
):
    reference_ids = reference_token_ids(
        TOKENIZER, (text for _, text in corpus_rows), end_id=2
    )
    expected = [
        (doc_id, tuple(ids))
        for (doc_id, _), ids in zip(corpus_rows, reference_ids, strict=True)
    ]

    digests = (
        token_files(spark, corpus, output=str(tmp_path)).orderBy("start").collect()
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in stored_rows
    ) == to_multiset(expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    start_offsets = accumulate((len(row.token_ids) for row in stored_rows), initial=0)
    assert list(map(tuple, digests)) == [
        (
            row.doc_id,
            start,
            len(row.token_ids),
            zlib.crc32(np.array(row.token_ids, "<u4")),
        )
        for row, start in zip(stored_rows, start_offsets, strict=False)
    ]


def test_orc_stripes_run_length_encoding_and_predicate_pushdown(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": False})
    docs_df = spark.range(25_000).selectExpr(
        "2 * id AS doc_id", "concat('text ', id) AS text"
    )
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=2
    )

    (path,), apache = tmp_path.glob("tokens/*.orc"), spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert len(reader.getStripes()) == 3 and reader.getRowIndexStride() == 1_000
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert list(footer.getColumnsList())[-1].getKind().name() == "DIRECT_V2"

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (count_scanned_rows(30_000), count_scanned_rows(30_001)) == (1_000, 0)
    filtered_df = read_token_files(spark, str(tmp_path)).filter("doc_id = 30000")
    assert (
        "EqualTo(doc_id,30000)" in physical_plan(filtered_df)
        and filtered_df.count() == 1
    )


def test_existing_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER),
            end_id=2,
        )
