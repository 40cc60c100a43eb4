"""Streaming detection of orphan calls, whose parent trip is missing or arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when, zeroifnull

from signalbox.operators.keys import all_non_empty, with_existing_row
from signalbox.operators.relational import union_all
from signalbox.schema import STOP_TIMES, TRIPS, TableSpec
from signalbox.sources.raw import stream_raw
from signalbox.sources.store import Store, Transaction
from signalbox.streaming.runner import CATCH_UP, Pace, read_or_create, run_into_store

_CALL_KEYS = "streamed_call_keys"
_TRIP_STATUS = "trip_arrival_status"


def stream_orphan_calls(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Track trips that are ``missing``, or that arrived ``late`` relative to their first call.

    Calls and trips are matched in the ``trip_arrival_status`` state table, because a stream-stream
    join could only report a missing trip once it had stopped waiting for a match. Each batch reads
    and updates only the affected trips, and no state is held in executor memory.
    """

    def stream_delivery_keys(spec: TableSpec, delivery_alias: str) -> DataFrame:
        raw_df = stream_raw(spark, source, spec.name, pace.files_per_batch)
        valid_df = raw_df.filter(all_non_empty(spec, spec.key))
        return valid_df.select(*spec.key, col("delivery_no").alias(delivery_alias))

    calls = stream_delivery_keys(STOP_TIMES, "first_call_delivery")
    trips = stream_delivery_keys(TRIPS, "trip_delivery")
    target = Store(spark, store)
    run_into_store(
        union_all([calls, trips]), target, _TRIP_STATUS, pace, _write_trip_revisions
    )
    return target.read(_TRIP_STATUS).dropna(subset="status").drop("revision")


def _write_trip_revisions(changes: Transaction, batch: DataFrame) -> None:
    """Count the batch's new calls and upsert a new status revision for each trip in the batch."""
    call_keys = batch.select(*STOP_TIMES.key).dropna().distinct()
    joined_keys = with_existing_row(
        call_keys, read_or_create(changes, _CALL_KEYS, call_keys), STOP_TIMES.key
    )
    new_keys = joined_keys.filter(col("displaced").isNull())
    new_calls = changes.merge(_CALL_KEYS, new_keys, STOP_TIMES.key).drop("displaced")

    delivery_cols = ("first_call_delivery", "trip_delivery")
    trip_updates = union_all([batch.drop("stop_sequence"), new_calls]).groupBy(
        "trip_id"
    )
    trip_updates = trip_updates.agg(
        lit(None).cast("string").alias("status"),
        count("stop_sequence").alias("call_count"),
        *(F.min(name).alias(name) for name in delivery_cols),
        lit(1).cast("bigint").alias("revision"),
    )
    sum_exprs = {
        n: col(n) + zeroifnull(f"displaced.{n}") for n in ("call_count", "revision")
    }
    min_exprs = {name: least(name, f"displaced.{name}") for name in delivery_cols}
    first_call_delivery, trip_delivery = map(col, delivery_cols)
    upserts = (
        with_existing_row(
            trip_updates,
            read_or_create(changes, _TRIP_STATUS, trip_updates),
            ["trip_id"],
        )
        .withColumns(sum_exprs | min_exprs)
        .withColumn(
            "status",
            when(trip_delivery.isNull(), "missing").when(
                trip_delivery > first_call_delivery, "late"
            ),
        )
    )
    changes.merge(_TRIP_STATUS, upserts, ["trip_id", "revision"])
