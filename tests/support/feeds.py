"""Helpers for building small test feeds from Python rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from signalbox.schema import TABLES

_FEED_FILES = pa.schema(
    {
        "file_id": pa.int64(),
        "package_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "file_name": pa.string(),
        "content": pa.string(),
    }
)


def write_raw(folder: Path, **tables: list[dict]) -> str:
    """Write raw tables as Parquet. Rows default to delivery 1 and a sequential ``row_id``."""
    folder.mkdir(exist_ok=True)
    schemas = {name: to_arrow_schema(spec.schema) for name, spec in TABLES.items()}
    for name, schema in {**schemas, "feed_files": _FEED_FILES}.items():
        rows = [
            {"row_id": n, "delivery_no": 1, **row}
            for n, row in enumerate(tables.get(name, []), 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_csv_folder(folder: Path, **files: str) -> str:
    """Create a feed folder, writing each table's CSV text verbatim."""
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.txt").write_bytes(text.encode())
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
