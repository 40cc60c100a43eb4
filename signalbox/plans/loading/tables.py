"""Shared load steps: creating or migrating tables, and inserting new rows."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalbox.limits import max_group_rows, num_sort_partitions
from signalbox.operators.keys import (
    get_valid_rows,
    prefilter_conflict_candidates,
    deduplicate_by_key,
    filter_by_value_ranges,
    get_new_rows,
)
from signalbox.operators.ordered import has_large_group, estimate_max_group_size
from signalbox.operators.relational import literal_rows, union_all
from signalbox.schema import (
    STOP_TIMES,
    TABLES,
    NullKeyPolicy,
    TableSpec,
    group_by_dependency_level,
)
from signalbox.session import run_concurrently
from signalbox.sources.feed import LONGEST_TRIP, Source, open_feed
from signalbox.sources.store import Snapshot, Store, Transaction

logger = logging.getLogger(__name__)


def create_tables(store: Store, specs: Iterable[TableSpec] = TABLES.values()) -> None:
    """Create missing tables and migrate those with an outdated schema or constraints.

    Migration rewrites a table: new columns are filled with nulls, rows missing a required value are
    dropped, and the first row per current key is kept. Up-to-date tables are left untouched. Once
    enabled for a table, null-safe key matching is preserved.
    """
    with store.transaction() as txn:
        for spec in (
            _with_stored_null_semantics(txn, requested) for requested in specs
        ):
            existing = txn.tables.get(spec.name)
            if existing is None:
                txn.create(spec.name, spec.schema, spec.constraints)
            elif (existing.schema, existing.constraints) != (
                spec.schema.jsonValue(),
                spec.constraints,
            ):
                existing_df = txn.read(spec.name).to(spec.schema)
                migrated_df = deduplicate_by_key(
                    get_valid_rows(existing_df, spec), spec
                )
                retained_count = txn.replace(spec.name, migrated_df, spec.constraints)
                logger.info(
                    "migrated %s, keeping %d of %d rows",
                    spec.name,
                    retained_count,
                    existing.rows,
                )


def insert_rows(
    txn: Transaction,
    incoming: Mapping[str, DataFrame],
    on_table_done: Callable[[str], None] | None = None,
    *,
    parse_seconds: float = 0,
    has_new_ids: bool = False,
) -> dict[str, int]:
    """Insert incoming rows with new keys and return the inserted row count per table.

    Existing rows are never overwritten, and foreign keys are not enforced. Incoming rows must have
    all required values. Parent tables are written first, and independent tables concurrently.

    Args:
        txn: The transaction to write in.
        incoming: The rows for each table, with distinct row ids.
        on_table_done: Called with the name of each table once it is written.
        parse_seconds: Time already spent reading the rows, included in the logged duration.
        has_new_ids: Whether the row ids are known to be greater than all existing ids.
    """

    def insert_into_table(spec: TableSpec) -> tuple[str, int]:
        start_time = time.monotonic() - parse_seconds
        name = spec.name
        df = (
            incoming[name]
            if has_new_ids
            else _resolve_id_collisions(txn, name, incoming[name])
        )
        count = _append_new_rows(txn, spec, df)
        if count and name == STOP_TIMES.name:
            max_trip_rows = estimate_max_group_size(txn.read_added(name), ["trip_id"])
            txn.tables[name].parts[-1].notes[LONGEST_TRIP] = max_trip_rows
        log_insert(name, count, time.monotonic() - start_time)
        if on_table_done:
            on_table_done(name)
        return name, count

    inserted_counts: dict[str, int] = {}
    for level in group_by_dependency_level(
        _with_stored_null_semantics(txn, TABLES[name]) for name in incoming
    ):
        inserted_counts.update(run_concurrently(txn.spark, insert_into_table, level))
    return inserted_counts


def log_insert(name: str, count: int, seconds: float) -> None:
    """Log a table's inserted row count and the combined read and write time."""
    logger.info("%s: read and inserted %d rows in %.1f s", name, count, seconds)


def import_rows(
    store: Store,
    incoming: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = TABLES,
    on_table_done: Callable[[str], None] | None = None,
) -> Transaction:
    """Create or migrate a store's tables, then insert rows with new keys in a single commit.

    The insert is atomic: a failed import leaves no partial data and can safely be retried.
    """
    create_tables(store, specs.values())
    with store.transaction() as txn:
        insert_rows(txn, incoming, on_table_done)
    return txn


def row_counts(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return the row count of each table, keyed by ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    zeros = literal_rows(
        spark, ((name, 0) for name in tables), "table_name string, rows bigint"
    )
    ones = (
        df.select(lit(name), lit(1)).toDF(*zeros.columns) for name, df in tables.items()
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("rows").alias(count_col))
    )


def get_or_load_store(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    table_names: Iterable[str] = TABLES,
) -> Store:
    """Load the feed into a store at ``path``, or reuse a source store if no path is given."""
    feed = open_feed(spark, source)
    if feed.store and not path:
        return feed.store
    store = Store(spark, path)
    import_rows(store, {name: feed.accepted(name) for name in table_names})
    return store


def _with_stored_null_semantics(snapshot: Snapshot, spec: TableSpec) -> TableSpec:
    """Return the spec, with null-safe key matching enabled if the existing table uses it."""
    existing = snapshot.tables.get(spec.name)
    if (
        existing
        and existing.constraints.get("null_keys") == NullKeyPolicy.WHEN_KEYS_EQUAL
    ):
        return replace(spec, null_keys=NullKeyPolicy.WHEN_KEYS_EQUAL)
    return spec


def _resolve_id_collisions(snapshot: Snapshot, name: str, df: DataFrame) -> DataFrame:
    """Offset all incoming row ids past the existing ones if any of them collides."""
    table = snapshot.tables[name]
    ids = df.select("row_id")
    min_id = ids.agg(F.min("row_id")).first()[0] if table.rows else None
    if min_id is None or min_id > table.last_row_id:
        return df
    existing_df = snapshot.read(name).filter(col("row_id") >= min_id)
    # Check the minimum id first: a single collision is enough to skip the full join.
    if (
        existing_df.filter(col("row_id") == min_id).isEmpty()
        and existing_df.join(ids, "row_id").isEmpty()
    ):
        return df
    return df.withColumn("row_id", col("row_id") - min_id + table.last_row_id + 1)


def _append_new_rows(txn: Transaction, spec: TableSpec, incoming_df: DataFrame) -> int:
    """Append incoming rows with new keys to a table and return the inserted row count.

    A large initial load is range-partitioned for deduplication, so it doubles as the sorted copy.
    """
    table = txn.tables[spec.name]
    existing_df = _read_conflict_candidates(txn, spec, incoming_df)
    leading_key = spec.key[0]
    max_rows = max_group_rows(txn.spark)
    if not table.parts and leading_key in spec.sort_keys and not spec.key_is_nullable:
        count = incoming_df.count()
        if count > max_rows and not has_large_group(incoming_df, [leading_key]):
            partitioned_df = incoming_df.repartitionByRange(
                num_sort_partitions(txn.spark, count), leading_key
            )
            txn.append(
                spec.name,
                get_new_rows(partitioned_df, existing_df, spec).sortWithinPartitions(
                    *spec.key
                ),
            )
            table.parts[0].sorted_copies[leading_key] = table.parts[0].folder
            return table.rows
    if table.rows > max_rows:
        incoming_df, existing_df = prefilter_conflict_candidates(
            incoming_df, existing_df, spec, table.rows
        )
    return txn.append(spec.name, get_new_rows(incoming_df, existing_df, spec))


def _read_conflict_candidates(
    snapshot: Snapshot, spec: TableSpec, incoming_df: DataFrame
) -> DataFrame:
    """Read existing rows, pruned to the incoming key ranges if a copy sorted by the key exists."""
    leading_key = spec.key[0]
    if not any(
        leading_key in part.sorted_copies for part in snapshot.tables[spec.name].parts
    ):
        return snapshot.read(spec.name)
    return filter_by_value_ranges(
        snapshot.read(spec.name, sorted_by=leading_key), incoming_df, leading_key
    )
