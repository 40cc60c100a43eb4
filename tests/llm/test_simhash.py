"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from signalbox.llm.ball_hashing import find_hamming_edges
from signalbox.llm.documents import read_documents
from signalbox.llm.jobs import simhash_groups
from signalbox.llm.simhash import drop_near_duplicates
from signalbox.operators.relational import literal_rows
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, reference_components


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_components(fingerprints, edges)


def test_groups_match_brute_force(spark, corpus, corpus_rows):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in corpus_rows
    ]
    expected = []
    for group in near_duplicate_groups(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    ):
        members = [row for row in doc_fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert to_multiset(simhash_groups(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "variants_per_shard"),
    [(4, 1_000_000), (4, 5_000), (3, 5_000), (0, 1_000)],
)
def test_edges_connect_fingerprints_within_hamming_distance(
    spark, distance, variants_per_shard
):
    rng, fingerprints = random.Random(distance), []

    def flip_bits(fingerprint, bits):
        return fingerprint ^ sum(1 << bit for bit in bits)

    for _ in range(20):
        random_walk = [rng.getrandbits(64)]
        for _ in range(12):
            random_walk.append(
                flip_bits(random_walk[-1], rng.sample(range(64), rng.randint(0, 6)))
            )
        fingerprints += random_walk
    dense_cluster = [
        flip_bits(2**64 - 1, rng.sample(range(30), rng.randint(2, 5)))
        for _ in range(150)
    ]
    signed = [value - 2**63 for value in [*fingerprints, *dense_cluster, 0, 2**63]]

    fingerprints_df = literal_rows(spark, zip(signed), "fingerprint long")
    edges = find_hamming_edges(fingerprints_df, distance, variants_per_shard).collect()
    assert reference_components(signed, edges) == near_duplicate_groups(
        signed, distance
    )


def test_keeps_exactly_one_row_per_group(spark, odd_corpus):
    docs_df = read_documents(spark, odd_corpus)
    deduped_df = drop_near_duplicates(docs_df)
    dropped = to_multiset(
        [
            EDGE_CASE_ROWS[2],
            EDGE_CASE_ROWS[3],
            EDGE_CASE_ROWS[10],
            (None, None),
            EDGE_CASE_ROWS[-1],
        ]
    )
    assert deduped_df.schema == docs_df.schema
    assert (
        to_multiset(deduped_df.select("doc_id", "text"))
        == to_multiset(row[:2] for row in EDGE_CASE_ROWS) - dropped
    )
