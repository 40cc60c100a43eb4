"""Store commits are atomic and never modify previously written data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from signalbox import Store
from signalbox.operators.keys import get_rows_to_upsert
from signalbox.operators.relational import literal_rows
from signalbox.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def merge_names(txn, incoming_df):
    upserts_df = get_rows_to_upsert(
        incoming_df, txn.read("names"), ["name"], ["row_id"]
    )
    txn.merge("names", upserts_df, ["name", "row_id"])


def test_failed_transaction_leaves_only_an_unused_folder(spark, store):
    store.publish(numbers=spark.range(3))
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.append("numbers", spark.range(5))
        assert txn.read("numbers").count() == 8
        raise RuntimeError
    assert store.read("numbers").count() == 3
    assert len(store.unused_folders()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.publish(numbers=spark.range(3)).read("numbers")
    store.publish(numbers=snapshot_df.filter("id > 0"))
    assert (snapshot_df.count(), store.read("numbers").count()) == (3, 2)


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_txn:
        stale_txn.append("numbers", spark.range(5))
        store.publish(numbers=spark.range(3))
    assert store.read("numbers").count() == 3


def test_merge_tombstones_replaced_rows_until_compaction(spark, store):
    schema = "row_id bigint, name string"
    store.publish(names=literal_rows(spark, [(5, "a"), (6, "b")], schema))
    with store.transaction() as txn:
        incoming_df = literal_rows(
            spark, [(1, "a"), (2, "a"), (7, "b"), (8, "c")], schema
        )
        merge_names(txn, incoming_df)
    assert_same_rows(store.read("names"), [(1, "a"), (6, "b"), (8, "c")])
    assert txn.tables["names"].rows == 3

    with store.transaction() as txn:
        txn.compact("names")
    assert_same_rows(store.read("names"), [(1, "a"), (6, "b"), (8, "c")])
    assert (len(txn.tables["names"].parts), txn.tables["names"].retired) == (1, [])


def test_compaction_rewrites_only_small_parts(spark, store):
    store.publish(
        names=spark.range(100).selectExpr("id + 10 AS row_id", "string(id) AS name")
    )
    with store.transaction() as txn:
        for name in ("1", "2", "new"):
            merge_names(
                txn, literal_rows(spark, [(10, name)], "row_id bigint, name string")
            )
        large_part = txn.tables["names"].parts[0]
        expected = collect_rows(txn.read("names"))
        txn.compact("names")

    table = store.snapshot().tables["names"]
    assert table.parts[0] == large_part and len(expected) == table.rows == 101
    assert [part.rows for part in table.parts] == [100, 3]
    assert [part.rows for part in table.retired] == [2]
    assert_same_rows(store.read("names"), expected)


def test_partitioned_table_preserves_column_order(spark, store):
    df = spark.range(4).select((col("id") % 2).alias("half"), "id")
    with store.transaction() as txn:
        txn.replace("numbers", df, partition_by="half")
        txn.append("numbers", df.filter("id = 0"))
    assert_same_rows(store.read("numbers").filter("half = 0"), [(0, 0), (0, 0), (0, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)
