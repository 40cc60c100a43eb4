"""Batch ingestion of feed packages from multiple agencies.

Each package is validated independently, and deduplication keeps the first record per key. Loading
all valid packages in one batch is therefore equivalent to loading them sequentially.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    min_by,
    size,
    when,
)

from signalbox.limits import max_group_rows
from signalbox.operators.ordered import with_running_aggregates, sum_before
from signalbox.operators.relational import lookup_join, union_all
from signalbox.plans.loading.maintenance import check_foreign_keys
from signalbox.plans.loading.tables import create_tables, insert_rows
from signalbox.schema import TABLES, TableSpec
from signalbox.scratch import materialize, materialize_with_metric
from signalbox.sources import packages
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.records import missing_values, typed_records
from signalbox.sources.store import Store

logger = logging.getLogger(__name__)

# Ordered from most to least severe. A package takes the most severe status among its files.
_STATUSES = ["missing_header", "unknown_header", "null_required", "loaded"]


def import_feed_packages(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Import all packages in ``package_id`` order and report status and row counts per table file.

    An invalid header or a missing required value rejects the entire package, and the reason is
    recorded in the ``rejected_files`` table. A stored row's ``delivery_no`` is its ``package_id``.
    """
    all_files = open_feed(spark, source).raw("feed_files")
    target = Store(spark, store)
    _warn_of_missing_files(all_files)
    files = packages.filter_table_files(all_files)
    records = materialize(
        packages.bind_records(files).withColumn(
            "lacks_value", size(missing_values()) > 0
        ),
        partition_by="table_name",
    )
    file_statuses, file_count = materialize_with_metric(
        _validate_files(files, records), F.count("*")
    )
    manifest = materialize(
        _build_file_manifest(file_statuses, sliced=file_count > max_group_rows(spark))
    )

    create_tables(target)
    with target.transaction() as txn:
        incoming = {
            name: _get_loadable_rows(
                records, manifest, spec, txn.tables[name].last_row_id
            )
            for name, spec in TABLES.items()
        }
        insert_rows(txn, incoming, has_new_ids=True)
        if rejected_count := txn.append(
            "rejected_files", _build_error_report(file_statuses)
        ):
            logger.error(
                "%d faulty files had their packages rejected; see rejected_files",
                rejected_count,
            )
        check_foreign_keys(txn)

    inserted_df = union_all(
        txn.read_added(name).select(
            col("delivery_no").alias("package_id"), lit(name).alias("table_name")
        )
        for name in TABLES
    )
    file_key = ["package_id", "table_name"]
    return (
        manifest.groupBy(*file_key, "status")
        .agg(F.sum("total_rows").alias("total_rows"))
        .join(
            inserted_df.groupBy(*file_key).agg(F.count("*").alias("inserted_rows")),
            file_key,
            "left",
        )
        .fillna({"inserted_rows": 0})
        .withColumn("skipped_rows", col("total_rows") - col("inserted_rows"))
    )


def _validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's ``total_rows`` and file-level validation ``status``."""
    file_stats = records.groupBy("file_id").agg(
        F.count("*").alias("total_rows"), bool_or("lacks_value").alias("lacks_value")
    )
    status = (
        when(packages.has_header_error(), col("status"))
        .when(col("lacks_value"), "null_required")
        .otherwise("loaded")
    )
    return (
        packages.validate_headers(files)
        .join(file_stats, "file_id", "left")
        .select(
            "package_id",
            "table_name",
            "file_id",
            coalesce("total_rows", lit(0)).alias("total_rows"),
            status.alias("status"),
            "missing_columns",
            "unknown_columns",
        )
    )


def _build_file_manifest(file_statuses: DataFrame, *, sliced: bool) -> DataFrame:
    """Return each file with its package's status and its row offset within the table's input."""
    worst_status = min_by("status", array_position(lit(_STATUSES), col("status")))
    package_statuses = file_statuses.groupBy("package_id").agg(
        worst_status.alias("status")
    )
    file_offsets = with_running_aggregates(
        file_statuses.select("package_id", "table_name", "file_id", "total_rows"),
        ["table_name"],
        ["package_id", "file_id"],
        sliced=sliced,
        rows_before=sum_before(col("total_rows")),
    )
    return lookup_join(file_offsets, package_statuses, "package_id")


def _get_loadable_rows(
    records: DataFrame, manifest: DataFrame, spec: TableSpec, last_row_id: int
) -> DataFrame:
    """Return one table's records from valid packages, with row ids above ``last_row_id``."""
    valid_files = manifest.filter(
        (col("status") == "loaded") & (col("table_name") == spec.name)
    )
    typed_df = typed_records(records, spec)
    return lookup_join(
        typed_df, valid_files.select("file_id", "rows_before"), "file_id"
    ).select(
        (col("rows_before") + col("record_no") + last_row_id).alias("row_id"),
        col("package_id").alias("delivery_no"),
        *spec.columns,
    )


def _build_error_report(file_statuses: DataFrame) -> DataFrame:
    status = col("status")
    error_message = (
        when(
            status == "missing_header",
            _format_name_list("lacks the headers", "missing_columns"),
        )
        .when(
            status == "unknown_header",
            _format_name_list("has the unknown headers", "unknown_columns"),
        )
        .otherwise("lacks required values")
    )
    return file_statuses.filter(status != "loaded").select(
        "package_id",
        "file_id",
        concat_ws(" ", "table_name", error_message).alias("error"),
    )


def _format_name_list(prefix: str, names_col: str) -> Column:
    return concat_ws(" ", lit(prefix), array_join(names_col, ", "))


def _warn_of_missing_files(files: DataFrame) -> None:
    file_presence = files.groupBy("package_id").agg(
        *(
            bool_or(col("file_name") == spec.file_name).alias(name)
            for name, spec in TABLES.items()
        )
    )
    missing_counts = file_presence.agg(
        *(count_if(~col(name)) for name in TABLES)
    ).first()
    for spec, count in zip(TABLES.values(), missing_counts, strict=True):
        if count:
            logger.warning(
                "%d packages have no %s; going on without it", count, spec.file_name
            )
