"""Tests for creating, migrating, loading and maintaining a store."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from signalbox import Store, open_feed
from signalbox.plans import calendars, loading
from signalbox.plans.loading.tables import get_or_load_store
from signalbox.schema import (
    TABLES,
    TABLES_WITH_NULL_SAFE_TRANSFERS,
    TRANSFERS,
    TRANSLATIONS,
)
from tests.support.compare import query_duckdb, assert_same_rows, collect_rows
from tests.support.feeds import table, write_raw

STOP_RULE = {"from_stop_id": "A", "to_stop_id": "B"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def awkward_store(spark, awkward):
    return get_or_load_store(spark, awkward)


def load_accepted_rows(spark, folder, **tables):
    feed = open_feed(spark, write_raw(folder, **tables))
    return {name: feed.accepted(name) for name in tables}


def test_create_tables_is_idempotent_and_creates_empty_typed_tables(store):
    loading.create_tables(store)
    loading.create_tables(store)
    assert store.snapshot().version == 1
    for name, spec in TABLES.items():
        assert (store.read(name).schema, store.read(name).collect()) == (
            spec.schema,
            [],
        )


def test_create_feed_store_returns_column_metadata(spark, awkward):
    rows = loading.create_feed_store(spark, awkward).collect()
    counts = {
        name: query_duckdb(awkward, f"SELECT count(*) FROM clean_{name}")[0][0]
        for name in TABLES
    }
    assert (len(rows), sum(row.is_required for row in rows)) == (83, 9)
    assert {(row.table_name, row.stored_rows) for row in rows} == set(counts.items())
    column_metadata = {row[:2]: row[2:6] for row in rows}
    assert column_metadata["translations", "language"] == (5, "string", True, 4)
    assert column_metadata["stops", "stop_lat"] == (5, "double", False, None)
    assert column_metadata["stop_times", "stop_sequence"] == (2, "bigint", True, 2)


@pytest.mark.parametrize(
    ("specs", "stored"), [(TABLES, 4), (TABLES_WITH_NULL_SAFE_TRANSFERS, 1)]
)
def test_stop_transfers_deduplicate_only_with_null_safe_keys(
    spark, store, tmp_path, specs, stored
):
    tables = load_accepted_rows(spark, tmp_path, transfers=[STOP_RULE, STOP_RULE])
    loading.import_rows(store, tables, specs)
    loading.import_rows(store, tables)
    assert sorted(collect_rows(store.read("transfers").select("row_id"))) == [
        (n + 1,) for n in range(stored)
    ]


def test_interrupted_import_commits_no_rows_and_can_be_retried(spark, store, tmp_path):
    tables = load_accepted_rows(
        spark,
        tmp_path,
        trips=[{"trip_id": "T"}, {"trip_id": None}],
        transfers=[STOP_RULE],
    )

    def interrupt_import(table_name):
        raise InterruptedError(table_name)

    with pytest.raises(InterruptedError, match="trips"):
        loading.import_rows(store, tables, on_table_done=interrupt_import)
    assert store.read("trips").count() == 0
    loading.import_rows(store, tables)
    assert (store.read("trips").count(), store.read("transfers").count()) == (2, 1)


def test_migration_adds_columns_and_makes_trip_ids_nullable(spark, store, tmp_path):
    rule = {**STOP_RULE, "from_trip_id": "T", "to_trip_id": "U"}
    old_df = load_accepted_rows(spark, tmp_path / "old", transfers=[rule])[
        "transfers"
    ].drop("min_transfer_time")
    with store.transaction() as txn:
        txn.replace(
            "transfers", old_df, replace(TRANSFERS, required=TRANSFERS.key).constraints
        )

    loading.import_rows(
        store, load_accepted_rows(spark, tmp_path / "new", transfers=[STOP_RULE])
    )
    assert store.snapshot().tables["transfers"].constraints == TRANSFERS.constraints
    stored_df = store.read("transfers").select("from_trip_id", "min_transfer_time")
    assert_same_rows(stored_df, [("T", None), (None, None)])


def test_migration_rekeys_translations_once(spark, store, tmp_path):
    rows = table(
        "table_name field_name record_id field_value language",
        ("stops", "stop_name", "A", "Port", "fr"),
        ("stops", "stop_name", "B", "Port", "fr"),
        ("stops", "stop_name", "C", "Mill", ""),
    )
    old_df = open_feed(spark, write_raw(tmp_path, translations=rows)).raw(
        "translations"
    )
    with store.transaction() as txn:
        txn.replace(
            "translations",
            old_df,
            replace(TRANSLATIONS, key=("record_id",)).constraints,
        )

    loading.create_tables(store)
    loading.create_tables(store)
    assert collect_rows(store.read("translations").select("record_id")) == [("A",)]
    assert store.snapshot().version == 2


def test_quarantined_rows_list_missing_columns(spark, store, tmp_path):
    calls = table("trip_id stop_sequence", ("T", 1), ("", None), (" ", None))
    feed = write_raw(tmp_path, stop_times=calls)
    loading.import_feed_with_quarantine(spark, feed, store=store.folder.path)
    assert_same_rows(
        store.read("quarantine").select("table_name", "row_id", "missing_columns"),
        [
            ("stop_times", 2, ["stop_sequence", "trip_id"]),
            ("stop_times", 3, ["stop_sequence"]),
        ],
    )


def test_upsert_is_idempotent(spark, store, tmp_path):
    calls = table(
        "delivery_no trip_id stop_sequence stop_id",
        (2, "T", 1, None),
        (1, "T", 1, "A"),
        (2, "T", 1, "B"),
    )
    feed = write_raw(tmp_path, stop_times=calls)
    loading.upsert_stop_times(spark, feed, store=store.folder.path)
    version = store.snapshot().version
    current_df = loading.upsert_stop_times(spark, feed, store=store.folder.path)
    assert collect_rows(
        current_df.select("row_id", "stop_id", "first_delivery_no")
    ) == [(1, None, 1)]
    assert store.snapshot().version == version


def test_out_of_order_incremental_upserts_match_single_batch(spark, store, tmp_path):
    calls = table(
        "row_id delivery_no trip_id stop_sequence stop_id",
        (7, 2, "T", 1, "B"),
        (7, 3, "T", 1, "C"),
        (7, 1, "T", 1, "A"),
    )
    for batch_no, call in enumerate(calls):
        feed = write_raw(tmp_path / str(batch_no), stop_times=[call])
        current_df = loading.upsert_stop_times(spark, feed, store=store.folder.path)
    assert collect_rows(
        current_df.select("delivery_no", "stop_id", "first_delivery_no")
    ) == [(3, "C", 1)]


def test_calendar_compaction_preserves_service_days(spark, awkward, store):
    calendars.compact_calendar(spark, awkward, store=store.folder.path)
    assert_same_rows(
        calendars.service_dates(spark, store),
        query_duckdb(awkward, "FROM service_days"),
    )
    for name in ("calendar", "calendar_dates"):
        assert store.read(name).schema == TABLES[name].declared_schema
