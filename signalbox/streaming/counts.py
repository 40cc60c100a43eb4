"""Incremental count reports over a stream of calls (``stop_times`` rows).

Each report maintains a narrow state table with the current row for each key and the group it was
counted in. A batch applies +1 for each upserted row and -1 for each superseded row, so totals are
never recomputed and no state is held in executor memory. The table is sorted by key, so a batch
reads only the trip ranges it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from signalbox.functions.times import (
    clock_hour,
    is_lexically_before,
    lenient_hour,
    parse_time,
)
from signalbox.operators.keys import get_valid_rows, get_rows_to_upsert
from signalbox.operators.relational import lookup_join
from signalbox.plans import views
from signalbox.plans.reports.destinations import (
    NOON,
    STOP_SEQUENCE_ORDER,
    trips_with_headsign,
)
from signalbox.schema import STOP_TIMES
from signalbox.sources.feed import open_feed
from signalbox.sources.raw import stream_raw
from signalbox.sources.store import Store, Transaction
from signalbox.streaming.runner import (
    CATCH_UP,
    Pace,
    increment_totals,
    read_or_create,
    run_into_store,
)


@dataclass(frozen=True)
class _StreamingCountSpec:
    """A streaming count of calls, deduplicated by key.

    Attributes:
        name: The name of the result table.
        group: The grouping columns. A call with a null in any of them is not counted.
        count: The name of the count column.
        classify: Adds the grouping columns to calls without dropping any rows.
        key: The deduplication key.
        precedence: The sort columns that determine which row is kept for each key.
    """

    name: str
    group: Sequence[str]
    count: str
    classify: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = STOP_TIMES.key
    precedence: Sequence[str] = ("row_id",)

    def run(
        self, spark: SparkSession, source: str, store: str | None, pace: Pace
    ) -> DataFrame:
        """Stream calls from the source folder and return the result table."""
        target = Store(spark, store)
        calls = stream_raw(spark, source, "stop_times", pace.files_per_batch)
        valid_calls = get_valid_rows(calls, STOP_TIMES).select(
            "row_id", *STOP_TIMES.key, "stop_id", "departure_time"
        )
        run_into_store(valid_calls, target, self.name, pace, self._apply)
        return target.read(self.name)

    def _apply(self, changes: Transaction, batch: DataFrame) -> None:
        state_table = f"{self.name}_counted"
        identity_cols = [*self.key, *self.precedence]
        state_cols = [*identity_cols, *self.group]
        state_df = read_or_create(
            changes, state_table, self.classify(batch).select(*state_cols)
        )
        upserts = self.classify(
            get_rows_to_upsert(batch, state_df, self.key, self.precedence)
        )
        merged_df = changes.merge(
            state_table, upserts.select(*state_cols, "displaced"), identity_cols
        )
        increments = merged_df.select(*self.group, lit(1).alias(self.count))
        retractions = merged_df.select("displaced.*").select(
            *self.group, lit(-1).alias(self.count)
        )
        increment_totals(
            changes, self.name, increments.unionByName(retractions).dropna(), self.group
        )


def stream_peak_hours(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Keep the departures per hour of the day current, counting a resent call once."""

    def add_departure_hour(calls: DataFrame) -> DataFrame:
        return calls.withColumn("hour_of_day", lenient_hour(col("departure_time")))

    count_spec = _StreamingCountSpec(
        "live_peak_hours", ["hour_of_day"], "departure_count", add_departure_hour
    )
    return count_spec.run(spark, source, store, pace).orderBy(
        desc("departure_count"), "hour_of_day"
    )


def stream_platform_load(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally count calls per station, platform and hour. Stops are static."""
    platforms = views.platforms(open_feed(spark, source))

    def add_platform_and_hour(calls: DataFrame) -> DataFrame:
        calls_with_hour = calls.withColumn(
            "hour_of_day", clock_hour(parse_time(col("departure_time")))
        )
        return lookup_join(calls_with_hour, platforms, "stop_id", "left")

    group_cols = ["station_id", "platform_code", "hour_of_day"]
    count_spec = _StreamingCountSpec(
        "live_platform_load", group_cols, "call_count", add_platform_and_hour
    )
    return count_spec.run(spark, source, store, pace)


def stream_morning_destinations(
    spark: SparkSession, source: str, *, store: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally count morning trips per destination. Trips are static.

    If a trip's actual origin call arrives late, the trip is reclassified using that call.
    """
    trips = trips_with_headsign(open_feed(spark, source))

    def add_morning_headsign(origins: DataFrame) -> DataFrame:
        is_morning = is_lexically_before(col("departure_time"), NOON)
        origins_with_headsign = origins.join(trips, "trip_id", "left")
        return origins_with_headsign.withColumn(
            "trip_headsign", when(is_morning, col("trip_headsign"))
        )

    count_spec = _StreamingCountSpec(
        "live_morning_destinations",
        ["trip_headsign"],
        "trip_count",
        add_morning_headsign,
        key=["trip_id"],
        precedence=STOP_SEQUENCE_ORDER,
    )
    return count_spec.run(spark, source, store, pace)
