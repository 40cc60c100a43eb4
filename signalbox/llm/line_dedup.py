"""Exact and near-duplicate line removal across a corpus.

MinHash LSH groups similar lines into candidate buckets, exact similarity checks turn the buckets
into connected components, and the first line of each component is kept. Exact duplicates are
collapsed within each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    nvl2,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from signalbox.llm.documents import (
    doc_id,
    document_key,
    has_word,
    split_lines,
    document_struct,
    document_text,
    remove_lines,
)
from signalbox.llm.line_components import BLOCK_CHARS, label_components
from signalbox.llm.minhash import LineSimilarity, find_candidate_buckets
from signalbox.llm.tasks import checkpoint_and_count, use_small_batches
from signalbox.operators.relational import lookup_join


def dedupe_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Keep the first line of each component of similar lines, ordered by ``doc_id`` and position.

    Matching ignores case and spacing, and blank lines are always kept. A document that loses all
    its lines is kept with empty text; null text stays null. Null ids sort last. Rows with the same
    id and text are treated as one document and get the same result.

    Returns:
        One row per input row: ``doc_id``; ``removed``, which lists the zero-based ``line_no`` of
        each removed line with the ``kept_doc_id`` and ``kept_line_no`` of its component's
        representative line; and ``document``, the input row without those lines.
    """
    use_small_batches(docs.sparkSession)
    keyed_docs = docs.select(document_key(), doc_id(), document_text())
    exploded_lines = posexplode(split_lines(col("text"))).alias("line_no", "line")
    lines = keyed_docs.select("key", "doc_id", exploded_lines).filter(
        has_word(col("line"))
    )
    lines = lines.withColumns(
        {"line_id": xxhash64("line"), "check": _secondary_hash(col("line"))}
    )
    occurrences, line_count = checkpoint_and_count(lines.drop("line"))

    bucket_members, _ = checkpoint_and_count(
        find_candidate_buckets(lines, line_count, similarity)
    )
    distinct_lines = lines.groupBy("line_id").agg(F.min("line").alias("line"))
    candidate_lines = distinct_lines.join(
        bucket_members.select("line_id").distinct(), "line_id", "left_semi"
    )
    derived_columns = {"check": _secondary_hash(col("line")), "chars": length("line")}
    candidate_lines, _ = checkpoint_and_count(
        candidate_lines.withColumns(derived_columns)
    )
    components = label_components(
        candidate_lines, bucket_members, similarity, block_chars
    )
    duplicate_candidates, _ = checkpoint_and_count(
        _find_duplicate_candidates(occurrences, components)
    )
    removals, _ = checkpoint_and_count(
        _find_lines_to_remove(duplicate_candidates, components)
    )

    joined = lookup_join(
        docs.select(document_key(), doc_id(), document_struct()),
        removals,
        "key",
        "left",
    )
    joined = joined.withColumn("removed", coalesce("removed", array()))
    return remove_lines(joined, col("removed.line_no")).select(
        "doc_id", "removed", "document"
    )


def _secondary_hash(line: Column) -> Column:
    """Return a second 64-bit hash. Lines are considered equal only if both hashes match."""
    return xxhash64(lit("check"), line)


def _find_duplicate_candidates(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the occurrences of lines with an exact or near duplicate. Most lines have neither."""
    repeated_ids = (
        occurrences.groupBy("line_id")
        .count()
        .filter(col("count") > 1)
        .select("line_id")
    )
    # A component's id is the line_id of one of its members.
    linked_lines = components.filter(col("line_id") != col("component"))
    candidate_ids = repeated_ids.union(
        linked_lines.select(explode(array("line_id", "component")))
    )
    return lookup_join(occurrences, candidate_ids.distinct(), "line_id", "left_semi")


def _find_lines_to_remove(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Collect the duplicate lines of each document ``key`` into a ``removed`` array."""
    labels = components.select("line_id", "check", "component")
    position = struct("key", "line_no", "doc_id")
    labelled = lookup_join(occurrences, labels, ["line_id", "check"], "left").select(
        coalesce("component", "line_id").alias("component"),
        nvl2("component", lit(0), "check").alias("check"),
        position.alias("place"),
    )
    first_occurrences = labelled.groupBy("component", "check").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        labelled, first_occurrences.filter(col("copies") > 1), ["component", "check"]
    )
    removed_line = struct(
        "place.line_no",
        col("first.doc_id").alias("kept_doc_id"),
        col("first.line_no").alias("kept_line_no"),
    )
    return (
        duplicates.filter(col("place") != col("first"))
        .groupBy("place.key")
        .agg(sort_array(collect_set(removed_line)).alias("removed"))
    )
