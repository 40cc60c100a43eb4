"""A directory of Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but an import spans ten tables. Every write therefore goes to a
new folder, and a small JSON commit file, created last, lists the folders that make up each table::

    <store>/_commits/0000000002.json
    <store>/stop_times/<unique name>/part-*.parquet

Readers use the latest commit, so uncommitted output from a failed run is never read. Files are
never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.types import StructType

from signalbox.files import HadoopDirectory
from signalbox.operators import sorting
from signalbox.operators.relational import empty_dataframe, union_all
from signalbox.scratch import new_scratch_path
from signalbox.session import run_concurrently


@dataclass
class Part:
    """Metadata for the rows added by one write, including any sorted copies by sort key.

    The rows are immutable, so statistics that a job records in ``notes`` never go stale.
    """

    folder: str
    rows: int
    last_row_id: int | None = None
    sorted_copies: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


@dataclass
class StoredTable:
    """Table metadata recorded in a commit.

    ``retired`` parts hold tombstones that identify superseded rows by the ``identity`` columns: the
    key plus the columns that distinguish its versions. ``bucketed`` describes a full copy of the
    table bucketed by a join key, and is invalidated when the table changes.
    """

    schema: dict
    constraints: dict = field(default_factory=dict)
    partition_by: str | None = None
    parts: list[Part] = field(default_factory=list)
    retired: list[Part] = field(default_factory=list)
    identity: list[str] = field(default_factory=lambda: ["row_id"])
    bucketed: dict | None = None

    @classmethod
    def from_json(cls, metadata: dict) -> StoredTable:
        """Deserialize table metadata from its commit file entry."""
        parts = {
            kind: [Part(**part) for part in metadata[kind]]
            for kind in ("parts", "retired")
        }
        return cls(**{**metadata, **parts})

    def add(self, part: Part) -> None:
        """Register a newly written part, unless it is empty."""
        if part.rows:
            self.parts.append(part)
            self.bucketed = None

    @property
    def rows(self) -> int:
        """The number of live rows in the table."""
        return sum(part.rows for part in self.parts) - sum(
            part.rows for part in self.retired
        )

    @property
    def last_row_id(self) -> int:
        """The highest ``row_id`` ever stored, or 0."""
        return max((part.last_row_id or 0 for part in self.parts), default=0)


class Snapshot:
    """The tables of a store as of one commit.

    Attributes:
        version: The commit number, or 0 if the store has no commits.
        tables: Table metadata by table name.
        marks: The progress marker of each idempotent writer, such as a stream's last batch ID.
    """

    def __init__(self, spark: SparkSession, folder: HadoopDirectory):
        self.spark = spark
        self._folder = folder
        self.version = _latest_version(folder)
        self.tables: dict[str, StoredTable] = {}
        self.marks: dict[str, int] = {}
        if self.version:
            commit = json.loads(folder.read_text(_commit_file(self.version)))
            self.marks = commit["marks"]
            self.tables = {
                name: StoredTable.from_json(t) for name, t in commit["tables"].items()
            }

    def read(self, name: str, sorted_by: str | None = None) -> DataFrame:
        """Read a table, using copies sorted by the ``sorted_by`` key where available."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"the store at {self._folder.path} has no table {name}"
            )
        table = self.tables[name]
        if table.bucketed and not sorted_by:
            return self._scan_buckets(table)
        rows = self.read_parts(name, table.parts, sorted_by)
        if not table.retired:
            return rows
        tombstones = self.read_parts(name, table.retired).select(*table.identity)
        return rows.join(tombstones, table.identity, "left_anti").select(*rows.columns)

    def read_parts(
        self, name: str, parts: list[Part], sorted_by: str | None = None
    ) -> DataFrame:
        """Read the given parts of a table without applying tombstones."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema)
        paths = [
            self._folder.path_of(p.sorted_copies.get(sorted_by, p.folder))
            for p in parts
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        if table.partition_by:
            return union_all(map(reader.parquet, paths)).select(*schema.names)
        return reader.parquet(*paths)

    def _scan_buckets(self, table: StoredTable) -> DataFrame:
        """Register and read the bucketed copy; Spark only supports bucketing via its catalog."""
        bucket_spec = table.bucketed
        location = self._folder.path_of(bucket_spec["folder"])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(bucket_spec['folder'])} "
            f"({StructType.fromJson(table.schema).toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_spec['key']}) INTO {bucket_spec['buckets']} BUCKETS LOCATION {location!r}"
        )
        return self.spark.table(_catalog_name(bucket_spec["folder"]))


class Transaction(Snapshot):
    """A writable snapshot that sees its own writes. Different tables may be written in parallel."""

    def __init__(self, spark: SparkSession, folder: HadoopDirectory):
        super().__init__(spark, folder)
        self._state_at_start = self._state()
        self._written: set[str] = set()

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows that this transaction added to a table."""
        parts = self.tables[name].parts
        return self.read_parts(
            name, [part for part in parts if part.folder in self._written]
        )

    def create(
        self,
        name: str,
        schema: StructType,
        constraints: dict | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        schema_json = schema.toNullable().jsonValue()
        self.tables[name] = StoredTable(schema_json, constraints or {}, partition_by)

    def append(self, name: str, rows: DataFrame, **options: object) -> int:
        """Append rows to a table, creating it if needed, and return the number of rows written.

        ``options`` are passed to the Parquet writer.
        """
        if name not in self.tables:
            self.create(name, rows.schema)
        table = self.tables[name]
        part = self._write(name, rows.to(StructType.fromJson(table.schema)), **options)
        table.add(part)
        return part.rows

    def replace(
        self,
        name: str,
        rows: DataFrame,
        constraints: dict | None = None,
        partition_by: str | None = None,
        **options: object,
    ) -> int:
        """Overwrite a table with ``rows``, which may be derived from the table itself."""
        self.create(name, rows.schema, constraints, partition_by)
        return self.append(name, rows, **options)

    def merge(
        self, name: str, upserts: DataFrame, identity_cols: Sequence[str]
    ) -> DataFrame:
        """Upsert rows, permanently tombstoning the existing rows in their ``displaced`` column.

        ``identity_cols`` is the table's key followed by columns that uniquely identify each version
        of a key; none may be null. Rows are sorted by these columns so that later merges can skip
        most of the data, and no existing file is rewritten. Returns a scan of the upserted rows,
        which callers can use to update derived tables.
        """
        if self.tables[name].retired and self.tables[name].identity != list(
            identity_cols
        ):
            self._drop_retired(name)
        table = self.tables[name]
        table.identity = list(identity_cols)
        part = self._write(name, _repartition_by_range(upserts, identity_cols))
        written_df = self.spark.read.schema(upserts.schema).parquet(
            self._folder.path_of(part.folder)
        )
        if part.rows and table.parts:
            tombstone_part = self._write(
                name, written_df.select("displaced.*").select(*identity_cols).dropna()
            )
            if tombstone_part.rows:
                table.retired.append(tombstone_part)
        table.add(part)
        return written_df

    def compact(self, name: str) -> None:
        """Compact a table's newest parts, stopping at one larger than all newer parts combined.

        This way, a row is rewritten only when its part at least doubles in size. The whole table is
        rewritten once it has one tombstone for every four live rows.
        """
        table = self.tables[name]
        if 4 * sum(part.rows for part in table.retired) >= table.rows > 0:
            self._drop_retired(name)
            return
        for parts in (table.parts, table.retired):
            start = len(parts) - 2
            while start > 0 and parts[start - 1].rows <= sum(
                part.rows for part in parts[start:]
            ):
                start -= 1
            if start >= 0:
                small_parts_df = self.read_parts(name, parts[start:])
                parts[start:] = [
                    self._write(
                        name, _repartition_by_range(small_parts_df, table.identity)
                    )
                ]

    def sort(self, name: str, key: str) -> None:
        """Write a copy sorted by ``key`` for each part that does not have one yet.

        Each file then covers a narrow key range, so lookups can skip files using Parquet
        statistics. Ranges also split on ``row_id`` to spread a skewed key evenly across files.
        """
        table = self.tables[name]

        def write_sorted_copy(part: Part) -> None:
            sorted_df = sorting.range_sort(
                self.read_parts(name, [part]), [key, "row_id"], part.rows
            )
            part.sorted_copies[key] = self._write(name, sorted_df).folder

        run_concurrently(
            self.spark,
            write_sorted_copy,
            [p for p in table.parts if key not in p.sorted_copies],
        )

    def bucket(self, name: str, key: str, num_buckets: int) -> None:
        """Write a bucketed copy of a table so joins and aggregations on ``key`` avoid a shuffle.

        Skewed buckets are split across multiple write tasks.
        """
        folder = self._new_folder(name)
        with_bucket_df = self.read(name).withColumn(
            "_bucket", pmod(F.hash(key), lit(num_buckets))
        )
        rebalanced_df = with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")
        writer = rebalanced_df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            _catalog_name(folder), "parquet", path=self._folder.path_of(folder)
        )
        self.tables[name].bucketed = {
            "folder": folder,
            "key": key,
            "buckets": num_buckets,
        }

    def commit(self) -> None:
        """Commit any changes. Raises ``FileExistsError`` if another writer committed first."""
        state = self._state()
        if state != self._state_at_start:
            self.version += 1
            self._folder.create_text(_commit_file(self.version), json.dumps(state))

    def _drop_retired(self, name: str) -> None:
        table = self.tables[name]
        live_part = self._write(
            name, _repartition_by_range(self.read(name), table.identity)
        )
        table.parts, table.retired = [live_part], []

    def _state(self) -> dict:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return {"tables": tables, "marks": dict(self.marks)}

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1}_{uuid4().hex}"

    def _write(self, name: str, rows: DataFrame, **options: object) -> Part:
        folder = self._new_folder(name)
        metrics = [count("*").alias("rows")]
        if "row_id" in rows.columns:
            metrics.append(F.max("row_id").alias("last_row_id"))
        observation = Observation()
        rows.observe(observation, *metrics).write.options(**options).parquet(
            self._folder.path_of(folder),
            partitionBy=self.tables[name].partition_by,
            compression="zstd",
        )
        self._written.add(folder)
        return Part(folder, **observation.get)


class Store:
    """A store at ``path``, or in a new place under ``spark.checkpoint.dir`` if none is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path or new_scratch_path(spark, "store"))

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.folder.contains(_commit_file(1))

    def snapshot(self) -> Snapshot:
        """Return the latest committed state, isolated from later commits."""
        return Snapshot(self.spark, self.folder)

    def read(self, name: str, sorted_by: str | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name, sorted_by)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit and is discarded if the block raises."""
        transaction = Transaction(self.spark, self.folder)
        yield transaction
        transaction.commit()

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Replace the given tables in a single commit."""
        with self.transaction() as changes:
            run_concurrently(
                self.spark, lambda name: changes.replace(name, tables[name]), tables
            )
        return changes

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for the store's owner to clean up."""
        tables = self.snapshot().tables
        parts = [
            part for table in tables.values() for part in table.parts + table.retired
        ]
        referenced = {
            folder
            for part in parts
            for folder in (part.folder, *part.sorted_copies.values())
        }
        referenced |= {
            table.bucketed["folder"] for table in tables.values() if table.bucketed
        }
        all_folders = (
            f"{name}/{entry}" for name in tables for entry in self.folder.names(name)
        )
        return [
            self.folder.path_of(folder)
            for folder in all_folders
            if folder not in referenced
        ]


def _repartition_by_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns``, or just rebalance if any of them is missing."""
    if not set(columns) <= set(rows.columns):
        return rows.hint("rebalance")
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _latest_version(folder: HadoopDirectory) -> int:
    """Find the latest commit by exponential search; contiguous versions avoid a full listing."""
    upper_bound = 1
    while folder.contains(_commit_file(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not folder.contains(_commit_file(n))
    )


def _catalog_name(folder: str) -> str:
    return f"signalbox_{folder.replace('/', '_')}"
