"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Results are checkpointed to shared storage between stages, so executor loss never
recomputes an earlier stage. See ``signalbox.llm`` for null, duplicate and empty-input handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from signalbox.llm.documents import read_documents
from signalbox.llm.language import identify_languages, train_language_model
from signalbox.llm.line_dedup import dedupe_lines
from signalbox.llm.packing import pack_documents, piece_crc32
from signalbox.llm.quality import evaluate_quality
from signalbox.llm.simhash import drop_near_duplicates
from signalbox.llm.tasks import checkpoint_and_count
from signalbox.llm.tokenizing import resolve_tokenizer_path

MIN_LANGUAGE_SCORE = 0.05
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill in missing labels.

    Texts that are null or contain no letters are dropped. If no row is labelled, all are dropped.
    """
    predictions_df = identify_languages(docs, train_language_model(docs))
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    filtered_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(labelled_doc.alias("document")).select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop short, repetitive or heavily stripped documents."""
    return evaluate_quality(docs).filter("kept").select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Rows are retained even if left empty."""
    return dedupe_lines(docs).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token IDs and their checksum."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID).select(
        "*", piece_crc32()
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents.parquet`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs, _ = checkpoint_and_count(stage(spark, docs, sf_dir))
    return docs
