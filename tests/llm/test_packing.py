"""Test that packing preserves all tokens, fills sequences, and groups related documents."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from signalbox.llm.bm25 import K1, B, Bm25Index, CorpusStatistics, build_postings
from signalbox.llm.documents import read_documents
from signalbox.llm.jobs import packed_sequences
from signalbox.llm.packing import pack_documents
from signalbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import to_multiset, documents, reference_token_ids, generate_text

TOKENIZER = "byte_bpe_50k.json"


def collect_packed_pieces(docs_df, **options):
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), end_id=0, **options
    ).collect()
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def test_pieces_reconstruct_documents_and_fill_sequences(spark, corpus, corpus_rows):
    pieces = collect_packed_pieces(
        read_documents(spark, corpus), window=100, shard_bytes=50_000
    )

    reconstructed, sequences = [], defaultdict(list)
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, _, ids = reconstructed[-1]
        assert (piece.doc_id, piece.start) == (doc_id, len(ids))
        assert 0 < 4 * piece.length == len(piece.token_bytes)
        ids += np.frombuffer(piece.token_bytes, "<u4").tolist()
        sequences[piece.sequence_id].append(piece)
    expected = reference_token_ids(
        TOKENIZER, (text for _, text in corpus_rows), end_id=0
    )
    assert to_multiset(
        (doc_id, size, *ids) for doc_id, size, ids in reconstructed
    ) == to_multiset(
        (doc_id, len(ids), *ids)
        for (doc_id, _), ids in zip(corpus_rows, expected, strict=True)
    )

    for sequence_id, sequence_pieces in sequences.items():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert size == 100 or (size < 100 and sequence_id + 1 not in sequences)


def test_job_returns_checksum_for_each_piece(spark, sample):
    texts = dict(read_documents(spark, sample).select("doc_id", "text").collect())
    token_ids_by_doc = dict(
        zip(
            texts, reference_token_ids(TOKENIZER, texts.values(), end_id=0), strict=True
        )
    )
    pieces = packed_sequences(spark, sample).collect()
    for piece in pieces:
        piece_token_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4"))
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        total_tokens / 1024
    )


def test_groups_documents_by_topic_regardless_of_row_order(spark):
    rows = [
        (
            n,
            f"{generate_text(n % 10, 15, 'de')} {generate_text(n, 10, 'ru')} the and of",
        )
        for n in range(60)
    ]
    pieces = collect_packed_pieces(documents(spark, rows), window=256)
    topics = [piece.doc_id % 10 for piece in pieces]
    # Ten topics require at least nine transitions; a random order produces about 54.
    assert sum(prev != curr for prev, curr in pairwise(topics)) < 2 * 9
    assert pieces == collect_packed_pieces(documents(spark, reversed(rows)), window=256)


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces = collect_packed_pieces(
        documents(spark, [(1, "the same text")] * 900), shard_bytes=50_000
    )
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert sum(shard_sizes.values()) == 900 and max(shard_sizes.values()) < 200


def test_neighbours_are_unique_and_ranked_by_bm25():
    texts = [generate_text(n, 5 + n % 20).title() + ", the end." for n in range(80)] + [
        "",
        "?!",
    ]
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freq = Counter(word for doc_terms in term_counts for word in doc_terms)
    total_terms = sum(doc_terms.total() for doc_terms in term_counts)

    def compute_bm25(doc_terms):
        length_norm = K1 * (1 - B + B * doc_terms.total() * len(texts) / total_terms)
        idf = {
            w: math.log1p((len(texts) - doc_freq[w] + 0.5) / (doc_freq[w] + 0.5))
            for w in doc_terms
        }
        shared_terms = {
            word: tf for word, tf in doc_terms.items() if word in term_counts[0]
        }
        return sum(
            idf[word] * tf * (K1 + 1) / (tf + length_norm)
            for word, tf in shared_terms.items()
        )

    postings, bounds = build_postings(pa.array(texts))
    frequencies = np.bincount(postings["term"] % (1 << 22), minlength=1 << 22)
    index = Bm25Index(
        postings, bounds, CorpusStatistics(len(texts), total_terms, frequencies)
    )
    neighbours = list(index.take_neighbours(index.take_any()))

    assert sorted(neighbours) == list(range(1, len(texts)))
    scores = [round(compute_bm25(term_counts[n]), 9) for n in neighbours]
    assert scores == sorted(scores, reverse=True)
