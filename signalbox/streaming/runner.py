"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalbox.operators.relational import empty_dataframe
from signalbox.sources.store import Store, Transaction

# Compact a table once it has this many data parts or tombstone parts.
_MAX_PARTS = 32


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch; unlimited by default.
        every: The processing-time trigger interval, such as ``"1 minute"``, at which to poll for
            files until stopped. If unset, the stream processes the available files and terminates.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


def run_into_store(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    pace: Pace,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Run a stream, committing each batch's changes atomically with its batch ID.

    Batches that Spark replays after a failure are detected by ID and skipped. If no file has ever
    arrived, an empty batch is applied so that the output tables are still created.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with Store(batch.sparkSession, store.folder.path).transaction() as changes:
            if (
                stream_name not in changes.marks
                or batch_id > changes.marks[stream_name]
            ):
                apply_batch(changes, batch)
                changes.marks[stream_name] = batch_id
                for table_name, table in changes.tables.items():
                    if max(len(table.parts), len(table.retired)) >= _MAX_PARTS:
                        changes.compact(table_name)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.path_of(f"_streams/{stream_name}"))
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    commit_batch(empty_dataframe(stream.sparkSession, stream.schema), -1)


def read_or_create(
    changes: Transaction,
    table_name: str,
    template_df: DataFrame,
    constraints: dict | None = None,
) -> DataFrame:
    """Read a table, first creating it with the schema of ``template_df`` if it does not exist."""
    if table_name not in changes.tables:
        changes.create(table_name, template_df.schema, constraints)
    return changes.read(table_name)


def increment_totals(
    changes: Transaction, table_name: str, deltas: DataFrame, group_cols: Sequence[str]
) -> None:
    """Add a batch's signed deltas to a totals table, dropping groups whose first metric is 0."""
    metric_cols = [column for column in deltas.columns if column not in group_cols]
    totals = (
        read_or_create(changes, table_name, deltas)
        .unionByName(deltas)
        .groupBy(*group_cols)
        .agg(*(F.sum(metric).alias(metric) for metric in metric_cols))
    )
    changes.replace(table_name, totals.filter(col(metric_cols[0]) != 0))
