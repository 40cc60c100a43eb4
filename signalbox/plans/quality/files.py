"""Inspect and validate packaged CSV files before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from signalbox.functions.numbers import parse_integer, parse_real
from signalbox.functions.text import blank_as_null
from signalbox.operators.relational import literal_rows, union_all
from signalbox.schema import REAL, STOP_TIMES, TABLES, TEXT, TableSpec
from signalbox.sources import packages, records
from signalbox.sources.feed import Source, open_feed


def read_feed_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every packaged file into numbered records, regardless of file name.

    ``field_values`` has one entry per header: short records are null-padded and extra fields dropped.
    """
    files = packages.with_headers(open_feed(spark, source).raw("feed_files"))
    values = transform("headers", lambda _, index: blank_as_null(get("fields", index)))
    return packages.split_records(files, "file_id", "headers").select(
        "file_id", "record_no", "headers", values.alias("field_values")
    )


def read_typed_stop_times(spark: SparkSession, source: Source) -> DataFrame:
    """Read all packages' stop times into one typed, unvalidated table, mapping columns by header."""
    files = packages.filter_table_files(
        open_feed(spark, source).raw("feed_files"), [STOP_TIMES]
    )
    stop_times = records.typed_records(packages.bind_records(files), STOP_TIMES)
    return stop_times.select("package_id", "record_no", *STOP_TIMES.columns)


def check_feed_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Report, for each package and table, whether the file exists and has a valid header."""
    files = open_feed(spark, source).raw("feed_files")
    expected = (
        files.select("package_id")
        .distinct()
        .withColumn("table_name", explode(lit(list(TABLES))))
    )
    header_checks = packages.validate_headers(packages.filter_table_files(files))
    return expected.join(header_checks, expected.columns, "left").select(
        *expected.columns,
        coalesce("status", lit("absent")).alias("status"),
        coalesce("missing_columns", packages.text_array()).alias("missing_columns"),
        coalesce("unknown_columns", packages.text_array()).alias("unknown_columns"),
    )


def check_number_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw values in each numeric column that would fail to parse and become null."""
    specs = [spec for spec in TABLES.values() if _numeric_columns(spec)]
    files = packages.filter_table_files(
        open_feed(spark, source).raw("feed_files"), specs
    )
    text = col("text")
    is_invalid = (
        when(col("is_real"), parse_real(text)).otherwise(parse_integer(text)).isNull()
    )
    counts_by_file = (
        packages.bind_records(files)
        .select(
            "table_name",
            "file_id",
            inline(records.case_by_table(_numeric_cells, specs)),
        )
        .filter(text.isNotNull())
        .groupBy(
            "table_name",
            "column_name",
            "file_id",
            when(is_invalid, text).alias("bad_text"),
        )
        .agg(count("*").alias("cells"))
    )
    placeholders = literal_rows(
        spark,
        ((spec.name, name, 0) for spec in specs for name in _numeric_columns(spec)),
        "table_name string, column_name string, cells bigint",
    )
    has_bad_text = col("bad_text").isNotNull()
    return (
        union_all([counts_by_file, placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("cells").alias("filled_values"),
            F.sum(when(has_bad_text, col("cells")).otherwise(0)).alias("bad_values"),
            count_distinct(when(has_bad_text, col("file_id"))).alias("bad_files"),
            F.min("bad_text").alias("first_bad_value"),
        )
    )


def _numeric_columns(spec: TableSpec) -> list[str]:
    return [name for name, dtype in spec.columns.items() if dtype != TEXT]


def _numeric_cells(spec: TableSpec) -> Column:
    return array(
        *(
            struct(
                lit(name).alias("column_name"),
                lit(spec.columns[name] == REAL).alias("is_real"),
                records.raw_value(spec, name).alias("text"),
            )
            for name in _numeric_columns(spec)
        )
    )
