"""Test line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.documents import read_documents
from signalbox.llm.jobs import line_dedup
from signalbox.llm.line_dedup import dedupe_lines
from signalbox.llm.minhash import LineSimilarity, find_candidate_buckets
from signalbox.llm.shingles import ShingleSets, paired_jaccard
from signalbox.operators.relational import literal_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    reference_components,
    generate_text,
    write_documents,
)


def shingles(line):
    text = " ".join(line.lower().split()).ljust(5)
    return {text[n : n + 5] for n in range(len(text) - 4)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_line_dedup(rows):
    """Yield each document's ID, remaining text, and removed lines with their canonical lines."""
    line_shingles = {
        (doc_id, line_no): shingles(line)
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    }
    edges = [
        (a, b)
        for a, b in combinations(line_shingles, 2)
        if jaccard(line_shingles[a], line_shingles[b]) >= 0.8
    ]
    canonical = {
        key: min(group)
        for group in reference_components(line_shingles, edges)
        for key in sorted(group)[1:]
    }
    for doc_id, text in rows:
        doc_lines = dict(enumerate(text.split("\n")))
        removed = {
            n: canonical[doc_id, n] for n in doc_lines if (doc_id, n) in canonical
        }
        remaining = "\n".join(line for n, line in doc_lines.items() if n not in removed)
        yield doc_id, remaining, tuple(
            (n, *canonical_key) for n, canonical_key in removed.items()
        )


def apply_random_edits(line, num_edits, rng):
    chars = list(line)
    for position in rng.sample(range(len(chars)), num_edits):
        chars[position] = rng.choice("0123456789")
    return "".join(chars)


def test_keeps_first_occurrence_of_near_duplicate_lines(spark, tmp_path):
    line = generate_text(1, 30)
    other = generate_text(2, 30)
    rows = [
        (7, f"{line}\n\n{other}\n\n{line}\nok"),
        (3, f" \n{line.upper().replace(' ', '  ')}\r\nOK\nabcdefgh"),
        (9, f"{other} and\nabcdefghi\nzabcdefg\n"),
    ]
    actual_df = line_dedup(spark, write_documents(documents(spark, rows), tmp_path))
    assert sorted(map(tuple, actual_df.collect())) == [
        (3, rows[1][1], 0, [], [], []),
        (7, f"\n{other}\n", 3, [0, 4, 5], [3, 3, 3], [1, 1, 2]),
        (9, "zabcdefg\n", 2, [0, 1], [7, 3], [2, 3]),
    ]


@pytest.mark.usefixtures("everything_is_large")
def test_buckets_with_multiple_components_match_brute_force(spark):
    rng, lines = random.Random(1), []
    for cluster_id in range(4):
        variants = [generate_text(cluster_id, 20)]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
            )
        lines += variants
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]

    # Short LSH bands produce large, mixed buckets, so every similar pair becomes a candidate.
    similarity = LineSimilarity(bands=16, band_hashes=2)
    actual = dedupe_lines(
        documents(spark, rows), similarity, block_chars=2_000
    ).collect()
    actual = [
        (row.doc_id, row.document.text, tuple(map(tuple, row.removed)))
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows))


def test_edge_case_rows_keep_columns_and_only_duplicate_is_emptied(spark, odd_corpus):
    docs_df = read_documents(spark, odd_corpus)
    deduped_df = dedupe_lines(docs_df).select("document.*")
    before = to_multiset(docs_df)
    after = to_multiset(deduped_df)
    ((doc_id, text, lang, source, _, *extras),) = before - after
    assert (doc_id, text) == EDGE_CASE_ROWS[-1] and deduped_df.dtypes == docs_df.dtypes
    assert after - before == to_multiset([(doc_id, "", lang, source, 0, *extras)])


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert line_dedup(spark, empty_corpus).collect() == []


def test_default_bands_have_high_recall_at_threshold():
    rng = random.Random(1)
    pairs = [
        (line, apply_random_edits(line, 3, rng))
        for line in (generate_text(n, 22) for n in range(3_000))
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.82]
    left_buckets, right_buckets = (
        LineSimilarity().buckets(list(side)) for side in zip(*pairs, strict=True)
    )
    assert (
        len(pairs) > 500 and (left_buckets == right_buckets).any(axis=1).mean() > 0.99
    )
    assert not (left_buckets[1:] == right_buckets[:-1]).any()


def test_partitioned_candidate_search_finds_all_shared_buckets(spark):
    rng = random.Random(1)
    similarity = LineSimilarity()
    lines = [
        apply_random_edits(generate_text(n % 40 if n % 2 else 0, 20), 1, rng)
        for n in range(300)
    ]
    line_ids_by_bucket = defaultdict(list)
    for line_id, buckets in enumerate(similarity.buckets(lines).tolist()):
        for bucket in buckets:
            line_ids_by_bucket[bucket].append(line_id)
    expected = [
        (bucket, n)
        for bucket, ids in line_ids_by_bucket.items()
        if len(ids) > 1
        for n in ids
    ]

    lines_df = literal_rows(
        spark, 2 * list(enumerate(lines)), "line_id long, line string"
    )
    assert to_multiset(
        find_candidate_buckets(lines_df, 600, similarity, entries_per_cell=500)
    ) == Counter(expected)


def test_jaccard_is_exact_across_unicode_scripts():
    lines = [
        generate_text(n % 3, 5 + n, lang) for n in range(6) for lang in ("en", "ru")
    ]
    lines += ["😀漢字かな交じり文 ab", "😀漢字かな交じり文\u3000AC", "a", " A ", "\x85"]
    shingle_sets = ShingleSets(lines, 5)
    for index, line in enumerate(lines):
        expected = [jaccard(shingles(line), shingles(other)) for other in lines]
        assert shingle_sets.jaccard(index, slice(0, len(lines))).tolist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(*[st.text("aB 漢😀", max_size=12)] * 2), min_size=1, max_size=9
    )
)
def test_batched_jaccard_matches_per_pair_scores(pairs):
    expected = [ShingleSets(list(pair), 3).jaccard(0, slice(1, 2))[0] for pair in pairs]
    assert (
        paired_jaccard([line for pair in pairs for line in pair], 3).tolist()
        == expected
    )
