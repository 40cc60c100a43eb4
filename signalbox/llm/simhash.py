"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from signalbox.llm.ball_hashing import find_hamming_edges
from signalbox.llm.documents import doc_id, document_key, document_struct, document_text
from signalbox.llm.tasks import (
    make_batched_udf,
    checkpoint_and_count,
    use_small_batches,
)
from signalbox.llm.union_find import find_components, relabel
from signalbox.operators.keys import first_per_key
from signalbox.operators.relational import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text, as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Shingles are word n-grams, split on ASCII whitespace and joined by spaces, with A-Z lowercased.
    Text with fewer than ``shingle_words`` words forms one shingle; text with none hashes to zero.
    """
    return make_batched_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components. A
    component's id is its smallest ``doc_id``, and is null only if all its members' ids are null.
    Null and blank texts have fingerprint zero and are matched like any other text.
    """
    labelled = _assign_components(docs, shingle_words, max_distance)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one input row per component: the one with the smallest ``doc_id``.

    Null ids sort last. Ties are broken by a hash of the text and then by the remaining columns.
    Identical rows are deduplicated.
    """
    labelled = _assign_components(docs, shingle_words, max_distance)
    representative_keys = labelled.groupBy("component").agg(F.min("key").alias("key"))
    tiebreaker = col("document").dropFields("text").cast("string")
    distinct_docs = first_per_key(
        docs.select(document_key(), document_struct()), ["key"], [tiebreaker]
    )
    return distinct_docs.join(representative_keys, "key", "left_semi").select(
        "document.*"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and ``component``."""
    use_small_batches(docs.sparkSession)
    fingerprint = simhash(document_text(), shingle_words).alias("fingerprint")
    hashed_docs, _ = checkpoint_and_count(
        docs.select(document_key(), doc_id(), fingerprint)
    )
    labels = find_components(find_hamming_edges(hashed_docs, max_distance))
    return checkpoint_and_count(
        relabel(hashed_docs.withColumn("component", col("fingerprint")), labels)
    )[0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )
