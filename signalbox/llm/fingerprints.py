"""FracMinHash sketches, which keep every shingle hash in a fixed fraction of the hash range.

Sketch size grows with text length, and each shingle is sampled based only on its own hash. The
sketch of a passage is therefore a subset of the sketch of any text containing it, regardless of
length, and sketches merge by set union (Irber et al., 2022). This module uses only built-in Spark
expressions, so no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from signalbox.llm.documents import (
    doc_id,
    document_key,
    let,
    document_text,
    split_words,
)
from signalbox.operators.relational import lookup_join

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Build a struct of the text's ``digest`` and about one in ``scale`` of its shingle ``hashes``.

    Shingles are lowercase word n-grams; text with fewer than ``shingle_words`` words forms a single
    shingle. Hashes are deduplicated and sorted, and null or blank text has none. The digest covers
    all words, so it distinguishes texts too short to have any sampled hashes.
    """

    def build_sketch(words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(words, start + 1, shingle_words)), 1
            )

        first_words = F.slice(
            words, 1, greatest(size(words) - (shingle_words - 1), lit(1))
        )
        sampled = F.filter(
            transform(first_words, hash_shingle), lambda h: h <= _MAX_HASH // scale
        )
        hashes = sort_array(array_distinct(sampled))
        return struct(xxhash64(words).alias("digest"), hashes.alias("hashes"))

    return let(split_words(lower(coalesce(text, lit("")))), build_sketch)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return ``doc_id`` and the :func:`fingerprint` of each input row, without a shuffle."""
    sketch = fingerprint(document_text(), shingle_words, scale)
    return docs.select(doc_id(), sketch.alias("fingerprint"))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction (0 to 1) of shingles in ``query`` that also occur in ``reference``.

    Fingerprints with equal digests score 1. Otherwise, a fingerprint with no hashes scores 0.
    """
    intersection_size = size(array_intersect(query["hashes"], reference["hashes"]))
    ratio = zeroifnull(try_divide(intersection_size, size(query["hashes"])))
    return when(query["digest"] == reference["digest"], 1.0).otherwise(ratio)


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint as ``<digest>:<hashes>``, using 16 hex digits per value."""

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    hashes = array_join(transform(sketch["hashes"], to_hex), "")
    return lower(concat(to_hex(sketch["digest"]), lit(":"), hashes))


def merge_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Merge fingerprints into a corpus sketch, with one row per ``hash`` to keep it distributed."""
    return fingerprints.select(_explode_hashes(col("fingerprint"))).dropna().distinct()


def containment_in_corpus(
    docs: DataFrame,
    corpus_sketch: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Return ``doc_id`` and the ``containment`` of each distinct document in a corpus sketch.

    The sketch must have been built with the same parameters. Documents with no hashes score 0.
    """
    sketch = fingerprint(document_text(), shingle_words, scale)
    hashes = docs.select(document_key(), doc_id(), _explode_hashes(sketch))
    joined_df = lookup_join(
        hashes, corpus_sketch.withColumn("found", lit(1)), "hash", "left"
    )
    match_rate = avg(zeroifnull("found")).alias("containment")
    return joined_df.groupBy("key", "doc_id").agg(match_rate).drop("key")


def _explode_hashes(sketch: Column) -> Column:
    return explode_outer(sketch["hashes"]).alias("hash")
