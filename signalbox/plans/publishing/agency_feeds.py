"""Split a feed into one importable feed per agency."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    when,
)

from signalbox.operators.relational import lookup_join, union_all
from signalbox.schema import TABLES, TableSpec
from signalbox.scratch import materialize, new_scratch_path
from signalbox.session import run_concurrently
from signalbox.sources.csv_export import CSV_DIALECT, write_feed_folders
from signalbox.sources.feed import Feed, Source, open_feed

_SAFE_NAME_PATTERN = r"\A[A-Z0-9][A-Z0-9_-]{0,63}\z"


def export_agency_feeds(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a CSV feed folder per agency under ``output``, read it back and return row counts.

    Each folder contains the agency's routes, their trips, stop times and calendars, the served stops
    and their parent stations, and the transfers among them. Each ``<table>.txt`` is a directory of CSV
    part files, which :func:`~signalbox.plans.loading.import_feed` reads as one file. Existing files
    are never overwritten.
    """
    output = output or new_scratch_path(spark, "agency-feeds")
    tables = _split_by_agency(open_feed(spark, source))
    folders = write_feed_folders(spark, tables, output)

    counts = [_count_records(spark, output, TABLES[name]) for name in tables if folders]
    expected = tables["agency"].select(
        "folder",
        explode(lit(list(tables))).alias("table_name"),
        "agency_id",
        lit(0).alias("count"),
    )
    return (
        union_all([expected, *counts])
        .groupBy("folder", "table_name")
        .agg(F.max("agency_id").alias("agency_id"), F.sum("count").alias("row_count"))
        .dropna()
        .select("agency_id", "table_name", "row_count")
    )


def safe_folder_name(agency_id: Column) -> Column:
    """Return the agency id if it is filesystem-safe, otherwise a sanitized prefix plus its hash."""
    prefix = substring(regexp_replace(agency_id, "[^A-Za-z0-9]", ""), 1, 24)
    digest = substring(sha2(agency_id, 256), 1, 32)
    return when(agency_id.rlike(_SAFE_NAME_PATTERN), agency_id).otherwise(
        concat_ws("~", prefix, digest)
    )


def _count_records(spark: SparkSession, output: str, spec: TableSpec) -> DataFrame:
    """Count the records in each exported file of a table using Spark's built-in CSV reader."""
    reader = spark.read.schema(spec.declared_schema).options(
        **CSV_DIALECT, multiLine=True
    )
    records = reader.csv(f"{output}/*/{spec.file_name}")
    folder = regexp_extract("path", rf"/([^/]+)/{re.escape(spec.file_name)}/[^/]+\z", 1)
    counts_by_file = records.groupBy(col("_metadata.file_path").alias("path")).count()
    return counts_by_file.select(
        folder.alias("folder"), lit(spec.name).alias("table_name"), "count"
    )


def _split_by_agency(feed: Feed) -> dict[str, DataFrame]:
    """Materialize each table with one copy of a row per agency ``folder`` it belongs to."""

    def with_folder(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(df, lookup_df.select(join_key, "folder"), join_key)

    agency = feed.records("agency").withColumn(
        "folder", safe_folder_name(col("agency_id"))
    )
    routes = with_folder(feed.table("routes"), agency, "agency_id")
    trips = materialize(with_folder(feed.table("trips"), routes, "route_id"))
    services = materialize(trips.select("service_id", "folder").distinct())
    trip_folders = trips.select("trip_id", "folder")
    stop_times = materialize(feed.join_trips(feed.stop_times_by_trip(), trip_folders))

    all_stops = feed.records("stops")
    served_stops = with_folder(
        all_stops, stop_times.select("stop_id", "folder").distinct(), "stop_id"
    )
    with_parents = served_stops.withColumn(
        "stop_id", explode(array("stop_id", "parent_station"))
    )
    stops = materialize(
        with_folder(
            all_stops, with_parents.select("stop_id", "folder").distinct(), "stop_id"
        )
    )
    other_tables = {
        "agency": agency,
        "routes": routes,
        "calendar": with_folder(feed.table("calendar"), services, "service_id"),
        "calendar_dates": with_folder(
            feed.table("calendar_dates"), services, "service_id"
        ),
        "transfers": _filter_transfers_by_folder(feed.table("transfers"), stops, trips),
    }
    materialized = zip(
        other_tables,
        run_concurrently(trips.sparkSession, materialize, other_tables.values()),
        strict=True,
    )
    return dict(materialized, trips=trips, stops=stops, stop_times=stop_times)


def _filter_transfers_by_folder(
    transfers: DataFrame, stops: DataFrame, trips: DataFrame
) -> DataFrame:
    """Assign each transfer to the folders containing both its stops and all trips it references."""
    stop_folders = stops.select("stop_id", "folder")
    trip_folders = trips.select("trip_id", "folder")
    df = lookup_join(
        transfers, stop_folders.toDF("from_stop_id", "folder"), "from_stop_id"
    )
    df = lookup_join(
        df, stop_folders.toDF("to_stop_id", "folder"), ["to_stop_id", "folder"]
    )
    for trip_col in ("from_trip_id", "to_trip_id"):
        df = lookup_join(df, trip_folders.toDF(trip_col, "owner"), trip_col, "left")
        df = df.filter(col(trip_col).isNull() | (col("owner") == col("folder"))).drop(
            "owner"
        )
    return df
