"""Upserts and version history across deliveries. Regular imports keep only a key's first row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, min_by, struct, when

from signalbox.operators.keys import (
    first_per_key,
    latest_delivery_sort_key,
    with_existing_row,
)
from signalbox.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    next_row,
    row_index,
    previous_row,
)
from signalbox.schema import INTEGER, STOP_TIMES, TRIPS, TableSpec
from signalbox.scratch import materialize
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store


def upsert_stop_times(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Upsert stop times so that rows from later deliveries replace older ones.

    Returns the ``current_stop_times`` table. The result is the same whether deliveries are batched,
    applied incrementally or replayed, so they are read once and merged in a single commit.
    """
    stop_times = open_feed(spark, source).keyed("stop_times")
    target = Store(spark, store)
    table_name = "current_stop_times"
    with target.transaction() as txn:
        if table_name not in txn.tables:
            txn.create(table_name, STOP_TIMES.schema.add("first_delivery_no", INTEGER))
    upsert(target, table_name, STOP_TIMES, stop_times)
    return target.read(table_name)


def upsert(
    store: Store, table_name: str, spec: TableSpec, deliveries: DataFrame
) -> None:
    """Upsert rows with non-null keys into a table that tracks each key's ``first_delivery_no``.

    The first row per key in a delivery is used. It fully replaces any row from an earlier delivery.
    """
    first_delivery_col = "first_delivery_no"
    latest_per_key = deliveries.groupBy(*spec.key).agg(
        min_by(struct(*deliveries.columns), latest_delivery_sort_key()).alias(
            "offered"
        ),
        F.min("delivery_no").alias(first_delivery_col),
    )
    incoming = col("offered")
    existing = col("displaced")
    keep_existing = existing.isNotNull() & (
        latest_delivery_sort_key(existing) <= latest_delivery_sort_key(incoming)
    )
    current = when(keep_existing, existing.dropFields(first_delivery_col)).otherwise(
        incoming
    )
    with store.transaction() as txn:
        changed_df = (
            with_existing_row(
                materialize(latest_per_key), txn.read(table_name), spec.key
            )
            .filter(
                ~keep_existing
                | (col(first_delivery_col) < existing[first_delivery_col])
            )
            .withColumn("current", current)
            .select(
                "current.*",
                least(first_delivery_col, existing[first_delivery_col]).alias(
                    first_delivery_col
                ),
                existing,
            )
        )
        txn.merge(
            table_name,
            changed_df,
            [*spec.key, "delivery_no", "row_id", first_delivery_col],
        )


def trip_version_history(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each trip, with validity ranges by delivery.

    A delivery starts a version if its first row for the trip differs from the previous delivery's.
    ``to_delivery`` is the delivery that starts the next version, or null for the current version.
    """
    trips = open_feed(spark, source).keyed("trips")
    is_skewed = has_large_group(trips, ["trip_id"])
    window_args = (["trip_id"], ["delivery_no"])

    deduplicated_df = first_per_key(trips, ["trip_id", "delivery_no"])
    lagged_df = with_running_aggregates(
        deduplicated_df,
        *window_args,
        sliced=is_skewed,
        previous=previous_row(*TRIPS.columns),
    )
    changed_df = lagged_df.filter(~col("previous").eqNullSafe(struct(*TRIPS.columns)))
    versions = with_running_aggregates(
        changed_df,
        *window_args,
        sliced=is_skewed,
        earlier=row_index(),
        next=next_row("delivery_no"),
    ).select(
        *TRIPS.columns,
        (col("earlier") + 1).alias("version_no"),
        col("delivery_no").alias("from_delivery"),
        col("next.delivery_no").alias("to_delivery"),
    )
    return Store(spark, store).publish(trip_history=versions).read("trip_history")
