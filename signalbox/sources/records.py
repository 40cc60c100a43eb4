"""Helpers for converting CSV records into typed tables.

A *bound* record has a ``table_name`` and a ``values`` array of raw strings in that table's schema
order, with null for an empty field or a column missing from the header. All ten tables share this
layout, so a whole feed can be parsed in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, transform, when

from signalbox.functions.numbers import parse_as
from signalbox.functions.text import blank_as_null, matching_labels
from signalbox.schema import TABLES, TableSpec


def bind_fields(fields: Column, field_indices: Column) -> Column:
    """Build a record's ``values`` from each schema column's index in the file (-1 if missing)."""
    return transform(field_indices, lambda index: blank_as_null(get(fields, index)))


def raw_value(spec: TableSpec, name: str) -> Column:
    """Return the raw string value of a column in a bound record."""
    return get("values", list(spec.columns).index(name))


@cache
def typed_value(spec: TableSpec, name: str) -> Column:
    """Parse a column of a bound record as its declared type."""
    return parse_as(raw_value(spec, name), spec.columns[name])


def typed_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter bound records to one table and expand ``values`` into typed columns."""
    table_df = records.filter(col("table_name") == spec.name)
    return table_df.withColumns(
        {name: typed_value(spec, name) for name in spec.columns}
    ).drop("values")


@cache
def missing_values() -> Column:
    """Return the names of a bound record's required columns that are null after parsing."""
    return case_by_table(
        lambda spec: matching_labels(
            {c: typed_value(spec, c).isNull() for c in spec.required}
        )
    )


def case_by_table(
    build_expr: Callable[[TableSpec], Column],
    specs: Iterable[TableSpec] = TABLES.values(),
) -> Column:
    """Build a CASE expression on ``table_name`` with one branch per table."""
    first_spec, *other_specs = specs
    case_expr = when(col("table_name") == first_spec.name, build_expr(first_spec))
    for spec in other_specs:
        case_expr = case_expr.when(col("table_name") == spec.name, build_expr(spec))
    return case_expr
