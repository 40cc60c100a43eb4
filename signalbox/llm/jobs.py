"""The corpus operators as jobs on a folder's ``documents.parquet``, with production settings.

Jobs that tokenize read their vocabulary from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from signalbox.llm.byte_bpe import decode_documents, encode_documents
from signalbox.llm.documents import read_documents
from signalbox.llm.language import identify_languages, train_language_model
from signalbox.llm.license_templates import DECLARATION
from signalbox.llm.licenses import scan_licenses
from signalbox.llm.line_dedup import dedupe_lines
from signalbox.llm.packing import pack_documents, piece_crc32
from signalbox.llm.quality import evaluate_quality
from signalbox.llm.simhash import group_near_duplicates
from signalbox.llm.token_counts import count_tokens
from signalbox.llm.token_files import ids_crc32, read_token_files, write_token_files
from signalbox.llm.tokenizing import resolve_tokenizer_path
from signalbox.scratch import new_scratch_path

QUALITY_VERDICTS_SQL = (
    Path(__file__).with_name("quality_verdicts.sql").read_text(encoding="utf-8")
)


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the licenses detected in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover declaration matches only.
    ``labels`` also includes names and notices. ``score`` is the best match score, or 0 if none.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    declarations = F.filter(matches, lambda match: match["kind"] == DECLARATION)
    return scan_licenses(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        size(declarations).cast("long").alias("n_base"),
        array_min(declarations["start"]).alias("first_word"),
        array_max(declarations["start"]).alias("last_word"),
        format_labels(declarations).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["score"])).alias("score"),
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document using a 32,000-piece vocabulary."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(read_documents(spark, input_dir), model_path)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded_df = encode_documents(read_documents(spark, input_dir), ranks_path)
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decode_documents(encoded_df, ranks_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(read_documents(spark, input_dir), tokenizer_path, end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        piece_crc32(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report the earlier line kept for each one removed."""
    return dedupe_lines(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "document.text",
        size("removed").cast("long").alias("n_removed_lines"),
        col("removed.line_no").alias("removed_line_nos"),
        col("removed.kept_doc_id").alias("kept_doc_ids"),
        col("removed.kept_line_no").alias("kept_line_nos"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, input_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_files(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read them back to return each document's offset and checksum.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, input_dir), output, tokenizer_path, end_id=2
    )
    checksum = ids_crc32(col("token_ids")).alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate and keep/drop decision."""
    return evaluate_quality(read_documents(spark, input_dir)).drop("document")


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_documents(spark, input_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
