"""Streaming ingestion of calls and packaged feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from signalbox.operators.keys import (
    get_valid_rows,
    get_rejected_rows,
    get_rows_to_upsert,
)
from signalbox.operators.relational import union_all
from signalbox.schema import STOP_TIMES
from signalbox.sources import packages
from signalbox.sources.raw import stream_raw
from signalbox.sources.store import Store, Transaction
from signalbox.streaming.runner import (
    CATCH_UP,
    Pace,
    increment_totals,
    read_or_create,
    run_into_store,
)


def stream_import_stop_times(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert calls into the store's ``stop_times``, keeping the lowest ``row_id`` for each key.

    A late-arriving row replaces an existing row with a higher ``row_id``. Rows with an incomplete
    key are written to the ``quarantine`` table.
    """
    target = Store(spark, store)

    def merge_batch(changes: Transaction, batch: DataFrame) -> None:
        existing_df = read_or_create(
            changes, "stop_times", batch, STOP_TIMES.constraints
        )
        upserts = get_rows_to_upsert(
            get_valid_rows(batch, STOP_TIMES), existing_df, STOP_TIMES.key, ["row_id"]
        )
        changes.merge("stop_times", upserts, [*STOP_TIMES.key, "row_id"])
        changes.append("quarantine", get_rejected_rows(batch, STOP_TIMES))

    calls = stream_raw(spark, source, "stop_times", pace.files_per_batch)
    run_into_store(calls, target, "import_stop_times", pace, merge_batch)
    return target.read("stop_times")


def stream_feed_file_intake(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Validate each incoming table file's header and track ingestion counts per day and table.

    Records from valid files are written to ``staged_records``, partitioned by table, as raw strings
    in schema order. Rejected files are listed in ``refused_files`` with the reason.
    """
    target = Store(spark, store)
    files = packages.filter_table_files(
        stream_raw(spark, source, "feed_files", pace.files_per_batch)
    )
    files_with_date = files.withColumn("received_date", col("received_at").cast("date"))
    run_into_store(
        files_with_date, target, "feed_file_intake", pace, _ingest_file_batch
    )
    return target.read("daily_intake")


def _ingest_file_batch(changes: Transaction, batch: DataFrame) -> None:
    files = packages.validate_headers(batch)
    is_rejected = packages.has_header_error()
    records = packages.bind_records(files.filter(~is_rejected), "received_date")
    if "staged_records" not in changes.tables:
        changes.create("staged_records", records.schema, partition_by="table_name")
    changes.append("staged_records", records)
    changes.append("refused_files", files.filter(is_rejected).drop("content"))

    group_cols = ["received_date", "table_name"]
    file_counts = files.groupBy(*group_cols).agg(
        count("*").alias("file_count"), count_if(is_rejected).alias("refused_files")
    )
    new_records = changes.read_added("staged_records")
    staged_counts = new_records.groupBy(*group_cols).agg(
        count("*").alias("staged_rows")
    )
    increment_totals(
        changes,
        "daily_intake",
        union_all([file_counts, staged_counts]).fillna(0),
        group_cols,
    )
