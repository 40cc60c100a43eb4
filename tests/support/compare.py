"""Helpers for comparing job output with expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from signalbox.definitions import with_shared_ctes


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within 1e-9, other values exactly."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert actual_rows == [tuple(map(_with_tolerance, row)) for row in expected_rows]


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that columns and rows match a DuckDB query over the raw tables in ``folder``."""
    with _connect(folder) as connection:
        result = connection.execute(statement)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(df, result.fetchall())


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query that can reference the shared CTEs from the job definitions."""
    with _connect(folder) as connection:
        return connection.execute(with_shared_ctes(query)).fetchall()


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _with_tolerance(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value
