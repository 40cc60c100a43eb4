"""Ingestion of raw deliveries, whose rows are typed but not yet validated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from signalbox.operators.keys import get_rejected_rows
from signalbox.operators.relational import literal_rows, union_all
from signalbox.plans.loading.maintenance import check_foreign_keys
from signalbox.plans.loading.tables import (
    create_tables,
    import_rows,
    insert_rows,
    row_counts,
    get_or_load_store,
)
from signalbox.schema import (
    METADATA_COLUMNS,
    TABLES,
    TABLES_WITH_NULL_SAFE_TRANSFERS,
    TableSpec,
)
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store

BULK_DELIVERY = 1


def create_feed_store(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Create a store with the ten feed tables, load the valid rows and describe its columns.

    Table schemas are verified again after the load, as they are on every later run against
    existing tables. This check does not modify any stored rows.
    """
    target = get_or_load_store(spark, source, store)
    create_tables(target)
    return describe_store(target)


def describe_store(store: Store) -> DataFrame:
    """Return one row per declared column of the feed tables, based on the store's metadata."""
    tables = store.snapshot().tables
    rows = []
    for name in TABLES:
        table = tables[name]
        key_positions = {
            column: i for i, column in enumerate(table.constraints["key"], 1)
        }
        data_fields = (
            c
            for c in StructType.fromJson(table.schema)
            if c.name not in METADATA_COLUMNS
        )
        rows += [
            (
                name,
                column.name,
                position,
                column.dataType.simpleString(),
                column.name in table.constraints["required"],
                key_positions.get(column.name),
                table.rows,
            )
            for position, column in enumerate(data_fields, 1)
        ]
    return literal_rows(
        store.spark,
        rows,
        "table_name string, column_name string, column_position bigint, data_type string, "
        "is_required boolean, key_position bigint, stored_rows bigint",
    )


def import_feed_with_quarantine(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Load a feed, quarantining invalid rows, and return a row count reconciliation per table.

    Rows missing a required value are excluded from deduplication. They are written to the store's
    ``quarantine`` table with the missing column names, in the same commit as the valid rows.
    """
    feed = open_feed(spark, source)
    target = Store(spark, store)
    create_tables(target)
    with target.transaction() as txn:
        insert_rows(txn, {name: feed.accepted(name) for name in TABLES})
        specs_to_validate = (spec for spec in TABLES.values() if spec.required)
        txn.append(
            "quarantine",
            union_all(
                get_rejected_rows(feed.raw(s.name), s) for s in specs_to_validate
            ),
        )

    total_counts = row_counts({name: feed.raw(name) for name in TABLES}, "total_rows")
    inserted_counts = row_counts(
        {name: txn.read_added(name) for name in TABLES}, "inserted_rows"
    )
    quarantined_counts = txn.read_added("quarantine").groupBy("table_name").count()
    skipped_count = col("total_rows") - col("quarantined_rows") - col("inserted_rows")
    return (
        total_counts.join(
            quarantined_counts.toDF("table_name", "quarantined_rows"),
            "table_name",
            "left",
        )
        .fillna({"quarantined_rows": 0})
        .join(inserted_counts, "table_name")
        .withColumn("skipped_rows", skipped_count)
    )


def reimport_feed(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Check idempotency by importing a feed twice and reporting the rows inserted by each run.

    Keys containing a null never conflict, so those rows are duplicated, except in ``translations``.
    """
    return _import_twice(spark, source, store, TABLES)


def reimport_feed_null_safe(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Import a feed twice with null-safe matching on transfer trip ids, and report insert counts.

    The second run inserts no transfers. The store persists this policy for later imports.
    """
    return _import_twice(spark, source, store, TABLES_WITH_NULL_SAFE_TRANSFERS)


def _import_twice(
    spark: SparkSession,
    source: Source,
    store: str | None,
    specs: Mapping[str, TableSpec],
) -> DataFrame:
    feed = open_feed(spark, source)
    target = Store(spark, store)
    create_tables(target, specs.values())
    incoming = {name: feed.accepted(name) for name in TABLES}

    def run_import() -> dict[str, int]:
        with target.transaction() as txn:
            counts = insert_rows(txn, incoming)
            check_foreign_keys(txn)
            return counts

    first_counts = run_import()
    second_counts = run_import()
    inserted_counts = literal_rows(
        spark,
        ((name, first_counts[name], second_counts[name]) for name in TABLES),
        "table_name string, first_inserted bigint, second_inserted bigint",
    )
    stored_counts = row_counts(
        {name: target.read(name) for name in TABLES}, "stored_rows"
    )
    incoming_counts = row_counts(incoming, "offered_rows")
    return incoming_counts.join(inserted_counts, "table_name").join(
        stored_counts, "table_name"
    )


def append_new_trips(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Load the bulk delivery's trips, then append and return new trips from later deliveries."""
    return _append_updates(spark, source, store, "trips")


def append_new_translations(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Load the bulk delivery's translations, then append and return new ones from later deliveries.

    Rows that reference their target only by id are deduplicated on all columns, so reloading the
    same rows is idempotent.
    """
    return _append_updates(spark, source, store, "translations")


def _append_updates(
    spark: SparkSession, source: Source, store: str | None, name: str
) -> DataFrame:
    valid_df = open_feed(spark, source).accepted(name)
    target = Store(spark, store)
    is_bulk = col("delivery_no") == BULK_DELIVERY
    import_rows(target, {name: valid_df.filter(is_bulk)})
    return import_rows(target, {name: valid_df.filter(~is_bulk)}).read_added(name)
