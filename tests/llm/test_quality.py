"""Test quality rules against the reference SQL query and handwritten cases."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from signalbox.llm import quality
from signalbox.llm.documents import read_documents
from signalbox.llm.jobs import QUALITY_VERDICTS_SQL, quality_verdicts
from signalbox.llm.quality import QualityRules, evaluate_quality
from tests.llm.support import to_multiset, documents, physical_plan, generate_text


def test_verdicts_match_reference_sql(spark, corpus):
    table_path = Path(corpus, "documents.parquet")
    with duckdb.connect() as connection:
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view("documents")
        expected = connection.sql(QUALITY_VERDICTS_SQL)
        verdicts_df = quality_verdicts(spark, corpus)
        assert verdicts_df.columns == expected.columns
        assert to_multiset(verdicts_df) == to_multiset(expected.fetchall())


def test_base_metrics_at_threshold_boundaries(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    half_repeated = f"{make_distinct_words(39)} {make_distinct_words(13)}"
    texts = [
        "a b c x a b c\n#é😀 <|>\n\n \n \n#é😀 <|>",
        "a a a a",
        make_distinct_words(49),
        make_distinct_words(50),
        half_repeated,
        f"{half_repeated} w13",
    ]
    rows = [(n, text, "en", f"site {n}") for n, text in enumerate(texts)]
    results = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row[1:8] for row in results] == [
        (11, 19, 8, 1, 6, True, False),
        (4, 4, 0, 0, 4, True, False),
        (49, 137, 0, 0, 0, True, False),
        (50, 140, 0, 0, 0, False, True),
        (52, 136, 0, 0, 26, False, True),
        (53, 139, 0, 0, 28, True, False),
    ]


@pytest.mark.parametrize("hash_bits", [2, 33])
def test_metrics_are_exact_despite_ngram_hash_collisions(spark, monkeypatch, hash_bits):
    def compute_reference_metrics(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        return len(words), sum(map(len, words)), len(repeated_positions)

    monkeypatch.setattr(quality, "_START_BITS", 64 - hash_bits)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aab😀\xa0    \t\n\v\f\r", k=3 * n)) for n in range(200)
    ]
    results_df = evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    metrics = results_df.select("n_words", "word_chars", "n_repeat_words").collect()
    assert list(map(tuple, metrics)) == list(map(compute_reference_metrics, texts))


def test_boilerplate_is_counted_per_host_over_distinct_texts(spark):
    footer = generate_text("footer", 40)
    rows = [
        (1, f"{generate_text(1)}\n{footer} 1", "en", None),
        (2, f" {footer.upper()}\t 22\r\n{generate_text(2)}", "en", None),
        (
            3,
            f"{footer} 3\n{generate_text(3)}\n\n{footer} 3\n{generate_text(33, 120)}",
            "en",
            None,
        ),
        (4, f"{generate_text(4, 20)}\n{footer} 4", "en", None),
        *(
            (n, f"{generate_text(n)}\n{footer} 1", "en", "three pages")
            for n in (5, 6, 7)
        ),
        *((n, generate_text("copied"), "en", "one page") for n in range(8, 14)),
    ]
    results = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }

    assert [n for n, row in results.items() if not row.kept] == [4] and not results[
        4
    ].base_failed
    cleaned = {
        1: generate_text(1),
        2: generate_text(2),
        3: f"{generate_text(3)}\n\n{generate_text(33, 120)}",
        4: generate_text(4, 20),
    }
    for doc_id, text, lang, source in rows:
        text = cleaned.get(doc_id, text)
        assert tuple(results[doc_id].document) == (
            doc_id,
            text,
            lang,
            source,
            len(text),
        )

    lenient_df = evaluate_quality(
        documents(spark, rows), rules=QualityRules(max_line_percent=100)
    )
    assert lenient_df.filter("n_removed_lines > 0").isEmpty()


def test_filtered_plan_has_no_python_udfs_or_recomputed_metrics(spark, sample):
    plan = physical_plan(evaluate_quality(read_documents(spark, sample)).filter("kept"))
    assert "Python" not in plan and "Arrow" not in plan
    for metric_expr in ("array_remove(", "regexp_extract_all(", "zip_with("):
        assert plan.count(metric_expr) == 1
