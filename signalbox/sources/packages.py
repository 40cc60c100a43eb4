"""Packaged feeds: many small feed folders stored in one table, with one row per file.

A *package* is one operator's feed folder. These functions take batch or streaming DataFrames with
``file_id``, ``package_id``, ``file_name`` and ``content`` columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from signalbox.functions import csv_text
from signalbox.schema import TABLES, TableSpec
from signalbox.sources.records import bind_fields, case_by_table


def filter_table_files(
    files: DataFrame, specs: Iterable[TableSpec] = TABLES.values()
) -> DataFrame:
    """Keep files named exactly ``<table>.txt`` for a table in ``specs`` and add ``table_name``."""
    table_files = files.filter(
        col("file_name").isin([spec.file_name for spec in specs])
    )
    return table_files.withColumn("table_name", substring_index("file_name", ".", 1))


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``headers``, the header names in file order; null for an empty file."""
    with_header_line = files.withColumn(
        "headers", csv_text.extract_header(col("content"))
    )
    return with_header_line.withColumn("headers", csv_text.fields(col("headers")))


def validate_headers(files: DataFrame) -> DataFrame:
    """Add ``missing_columns``, ``unknown_columns`` and a validation ``status`` to table files.

    In order of precedence, the status is ``empty``, ``missing_header``, ``unknown_header`` or
    ``ok``. An unknown header is an error only if the file has records.
    """
    headers = col("headers")

    def sorted_difference(left: Column, right: Column) -> Column:
        return coalesce(sort_array(array_except(left, right)), text_array())

    header_diffs = with_headers(files).withColumns(
        {
            "missing_columns": sorted_difference(
                _column_names_by_table(lambda spec: spec.required_headers), headers
            ),
            "unknown_columns": sorted_difference(
                headers, _column_names_by_table(lambda spec: spec.columns)
            ),
        }
    )
    has_unknown_header = (size("unknown_columns") > 0) & csv_text.has_records(
        col("content")
    )
    status = (
        when(headers.isNull(), "empty")
        .when(size("missing_columns") > 0, "missing_header")
        .when(has_unknown_header, "unknown_header")
        .otherwise("ok")
    )
    return header_diffs.withColumn("status", status)


def has_header_error() -> Column:
    """Return a predicate matching files that failed :func:`validate_headers`."""
    return col("status").isin("missing_header", "unknown_header")


def split_records(files: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Explode files into records with ``keep_columns``, 1-based ``record_no`` and raw ``fields``."""
    selected = files.select(*keep_columns, "content")
    exploded = selected.select(
        "*", posexplode(csv_text.lines(col("content"))).alias("_no", "_line")
    )
    return exploded.filter(col("_no") > 0).select(
        *selected.columns[:-1],
        col("_no").cast("bigint").alias("record_no"),
        csv_text.fields(col("_line")).alias("fields"),
    )


def bind_records(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Split table files into records and map fields to columns using each file's header."""
    passthrough_columns = ["table_name", "package_id", "file_id", *keep_columns]
    positions = transform(
        _column_names_by_table(lambda spec: spec.columns),
        lambda name: (array_position("headers", name) - 1).cast("int"),
    )
    records = split_records(
        with_headers(files), *passthrough_columns, positions.alias("places")
    )
    return records.select(
        *passthrough_columns,
        "record_no",
        bind_fields(col("fields"), col("places")).alias("values"),
    )


def text_array(values: Iterable[str] = ()) -> Column:
    """Build an ``array<string>`` literal that keeps its element type even when empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def _column_names_by_table(get_names: Callable[[TableSpec], Iterable[str]]) -> Column:
    return case_by_table(lambda spec: text_array(get_names(spec)))
