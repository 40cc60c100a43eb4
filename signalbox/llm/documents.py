"""Document column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> Column:
    """Build a non-null key that sorts by id and distinguishes documents by a hash of id and text.

    The key depends only on row content, so it is deterministic across task retries.
    """
    sort_id = coalesce(doc_id(), lit(_NULL_ID_SENTINEL))
    digest = xxhash64(doc_id(), col("text").cast("string"))
    return struct(sort_id.alias("order"), digest.alias("digest")).alias("key")


def document_struct() -> Column:
    """Nest all input columns in a ``document`` struct to avoid column name collisions."""
    return struct("*").alias("document")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping blank lines."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Check whether text contains any character other than ASCII whitespace."""
    return ltrim(text, lit(string.whitespace)) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def remove_lines(df: DataFrame, line_numbers: Column) -> DataFrame:
    """Remove lines by zero-based index from each ``document`` and update ``n_chars`` if present.

    Documents with no lines to remove are left unchanged.
    """

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    original_doc = col("document")
    is_changed = size(line_numbers) > 0
    filtered_text = when(
        is_changed, let(split_lines(original_doc["text"]), join_kept_lines)
    )
    updated_doc = original_doc.withField("text", col("_shortened"))
    if "n_chars" in df.schema["document"].dataType.names:
        updated_doc = updated_doc.withField("n_chars", length("_shortened"))
    return (
        df.withColumn("_shortened", filtered_text)
        .withColumn("document", when(is_changed, updated_doc).otherwise(original_doc))
        .drop("_shortened")
    )
