"""A common interface to feed tables backed by raw files, a store or in-memory DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, monotonically_increasing_id

from signalbox.limits import max_group_rows
from signalbox.operators.keys import (
    get_valid_rows,
    empty_strings_to_null,
    deduplicate_by_key,
    first_per_key,
    all_non_empty,
    filter_by_value_ranges,
)
from signalbox.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    estimate_max_group_size,
)
from signalbox.operators.relational import lookup_join
from signalbox.schema import TABLES
from signalbox.sources.csv_folder import read_feed_folder
from signalbox.sources.raw import read_raw
from signalbox.sources.store import Snapshot, Store

# Statistic recorded at load time for each ``stop_times`` part: the maximum row count per trip.
LONGEST_TRIP = "longest_trip"


class Feed:
    """The ten tables of a feed.

    *Clean* rows are those that a lenient load would store: empty strings become null, rows missing
    a required value are dropped, and the first row per key in arrival order is kept. Stored rows
    are already clean. Raw rows are cleaned within each job, only in the columns that the job reads.
    """

    store: Store | None = None

    def __init__(self, read_table: Callable[[str], DataFrame], *, is_clean: bool):
        self._read = cache(read_table)
        self._is_clean = is_clean

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Feed:
        """Create a feed from raw DataFrames in the table schemas. Unused tables may be omitted."""
        return cls(frames.__getitem__, is_clean=False)

    def raw(self, name: str) -> DataFrame:
        """Return the source rows without cleaning them."""
        return self._read(name)

    def accepted(self, name: str) -> DataFrame:
        """Return the rows that have all required values, including duplicates."""
        df = self.raw(name)
        return df if self._is_clean else get_valid_rows(df, TABLES[name])

    def keyed(self, name: str) -> DataFrame:
        """Return the accepted rows with no null key columns, including duplicates."""
        spec = TABLES[name]
        df = self.raw(name).filter(
            all_non_empty(spec, dict.fromkeys(spec.key + spec.required))
        )
        return (
            df if self._is_clean else empty_strings_to_null(df, spec, filled=spec.key)
        )

    def table(self, name: str) -> DataFrame:
        """Return the clean, deduplicated rows."""
        df = self.accepted(name)
        return df if self._is_clean else deduplicate_by_key(df, TABLES[name])

    def records(self, name: str) -> DataFrame:
        """Return exactly one clean row per key, excluding rows with a null key column."""
        df = self.keyed(name)
        return df if self._is_clean else first_per_key(df, TABLES[name].key)

    def table_around(
        self, name: str, lookup_values: DataFrame, column: str
    ) -> DataFrame:
        """Return clean rows, including at least those whose ``column`` is in ``lookup_values``."""
        return self.table(name)

    @cached_property
    def has_long_trips(self) -> bool:
        """Whether any trip has too many rows for a single task."""
        limit = max_group_rows(self.raw("stop_times").sparkSession)
        if self._trip_length_bound() <= limit:
            return False
        return estimate_max_group_size(self.keyed("stop_times"), ["trip_id"]) > limit

    def stop_times_by_trip(self) -> DataFrame:
        """Return the clean ``stop_times`` for a job that partitions by trip next.

        When there are no long trips, deduplication shares its shuffle and sort with the next step
        of the job, which halves the passes over the largest table.
        """
        if self._is_clean or self.has_long_trips:
            return self.table("stop_times")
        trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence", "row_id")
        is_duplicate = (
            lag("stop_sequence").over(trip_window).eqNullSafe(col("stop_sequence"))
        )
        flagged = self.keyed("stop_times").withColumn("_is_repeat", is_duplicate)
        return flagged.filter(~col("_is_repeat")).drop("_is_repeat")

    def along_trips(
        self, calls: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates to this feed's calls, per trip in ``stop_sequence`` order."""
        return with_running_aggregates(
            calls,
            ["trip_id"],
            ["stop_sequence"],
            sliced=self.has_long_trips,
            **aggregates,
        )

    def with_short_trip_ids(self, calls: DataFrame) -> DataFrame:
        """Replace ``trip_id`` in this feed's calls with a surrogate key that is cheap to shuffle.

        This is a no-op if the feed has long trips. The keys are nondeterministic, so materialize
        the result before reusing it.
        """
        if self.has_long_trips:
            return calls
        numbered = calls.withColumn("_call_no", monotonically_increasing_id())
        surrogate_key = F.min("_call_no").over(Window.partitionBy("trip_id"))
        return numbered.withColumn("trip_id", surrogate_key).drop("_call_no")

    def with_trip(self, calls: DataFrame, *columns: str) -> DataFrame:
        """Add the given ``trips`` columns to this feed's calls, dropping unmatched calls."""
        return self.join_trips(calls, self.records("trips").select("trip_id", *columns))

    def join_trips(self, calls: DataFrame, trips: DataFrame) -> DataFrame:
        """Join this feed's calls to a DataFrame with one row per trip.

        When there are no long trips, the join can reuse the calls' partitioning by ``trip_id``.
        """
        if self.has_long_trips:
            return lookup_join(calls, trips, "trip_id")
        return calls.join(trips, "trip_id")

    def _trip_length_bound(self) -> float:
        """Return an upper bound on the rows per trip without scanning any data."""
        return math.inf


class StoredFeed(Feed):
    """A feed backed by a store snapshot, using its sorted copies and statistics to reduce scans."""

    def __init__(self, snapshot: Snapshot, store: Store | None = None):
        super().__init__(snapshot.read, is_clean=True)
        self._snapshot, self.store = snapshot, store

    def table_around(
        self, name: str, lookup_values: DataFrame, column: str
    ) -> DataFrame:
        """Filter to ranges covering ``lookup_values``, preferring a copy sorted by ``column``."""
        return filter_by_value_ranges(
            self._snapshot.read(name, sorted_by=column), lookup_values, column
        )

    def _trip_length_bound(self) -> float:
        parts = self._snapshot.tables["stop_times"].parts
        return sum(part.notes.get(LONGEST_TRIP, part.rows) for part in parts)


Source = str | Store | Feed


def open_feed(spark: SparkSession, source: Source) -> Feed:
    """Open a feed from a store, a CSV folder or a folder of raw Parquet tables."""
    if isinstance(source, Feed):
        return source
    store = source if isinstance(source, Store) else Store(spark, source)
    if store.exists():
        return StoredFeed(store.snapshot(), store)
    if any(store.folder.contains(spec.file_name) for spec in TABLES.values()):
        return Feed.from_frames(read_feed_folder(spark, store.folder.path).tables())
    return Feed(lambda name: read_raw(spark, store.folder.path, name), is_clean=False)
