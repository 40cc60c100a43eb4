"""Streaming results match batch results regardless of file order, restarts and replays."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from signalbox import Store, streaming
from signalbox.sources.store import Transaction
from signalbox.streaming import runner
from tests.support.compare import query_duckdb, assert_same_rows
from tests.support.feeds import table
from tests.support.packages import packaged_files

STREAMED_TABLES = {
    "stream_import_stop_times": ["stop_times"],
    "stream_peak_hours": ["stop_times"],
    "stream_platform_load": ["stop_times"],
    "stream_morning_destinations": ["stop_times"],
    "stream_orphan_calls": ["stop_times", "trips"],
}


class Inbox:
    """A raw landing directory where each streamed table arrives in three randomized batches."""

    def __init__(self, source: str, folder: Path, streamed_tables: list[str]):
        self.path, self._pending = str(folder), []
        folder.mkdir()
        for file in Path(source).glob("*.parquet"):
            if file.stem in streamed_tables:
                (folder / file.name).mkdir()
                rows = pq.read_table(file)
                permutation = random.Random(2).sample(range(len(rows)), len(rows))
                self._pending.append(
                    (
                        folder / file.name,
                        [rows.take(permutation[n::3]) for n in range(3)],
                    )
                )
            else:
                (folder / file.name).symlink_to(file)

    def land(self, *batch_ids: int) -> None:
        for folder, batches in self._pending:
            for batch_id in batch_ids:
                pq.write_table(batches[batch_id], folder / f"{batch_id}.parquet")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(runner, "_MAX_PARTS", 2)


def run_with_a_restart(spark, job, inbox, store):
    inbox.land(0)
    job(spark, inbox.path, store=store)
    inbox.land(1, 2)
    return job(spark, inbox.path, store=store, pace=streaming.Pace(files_per_batch=1))


def test_file_intake_counts_files_stages_records_and_rejects_bad_headers(
    spark, awkward, tmp_path, store
):
    inbox = Inbox(awkward, tmp_path / "inbox", ["feed_files"])
    result_df = run_with_a_restart(
        spark, streaming.stream_feed_file_intake, inbox, store
    )

    daily_counts, rejected = defaultdict(list), []
    for file in packaged_files(awkward):
        if file.spec:
            is_rejected = file.status.endswith("header")
            rejected += [(file.file_id, file.status)] * is_rejected
            file_counts = (1, is_rejected, 0 if is_rejected else len(file.records))
            daily_counts[file.received_at.date(), file.spec.name].append(file_counts)
    expected = [(*key, *map(sum, zip(*counts))) for key, counts in daily_counts.items()]

    assert_same_rows(result_df, expected)
    assert_same_rows(
        Store(spark, store).read("refused_files").select("file_id", "status"), rejected
    )
    assert Store(spark, store).read("staged_records").count() == sum(
        row[-1] for row in expected
    )


def test_replaying_committed_batch_is_idempotent(spark, awkward, store, monkeypatch):
    original_commit = Transaction.commit

    def commit_and_fail(txn):
        original_commit(txn)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Transaction, "commit", commit_and_fail)
        streaming.stream_import_stop_times(spark, awkward, store=store)
    streaming.stream_import_stop_times(spark, awkward, store=store)

    missing_key_sql = (
        "SELECT row_id FROM raw_stop_times EXCEPT SELECT row_id FROM valid_stop_times"
    )
    assert_same_rows(
        Store(spark, store).read("quarantine").select("row_id"),
        query_duckdb(awkward, missing_key_sql),
    )
    assert Store(spark, store).snapshot().version == 1


def test_stream_without_input_files_returns_empty_result(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", ["stop_times"])
    assert streaming.stream_peak_hours(spark, inbox.path).collect() == []
