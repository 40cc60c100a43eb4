"""Required-column validation, deduplication and upsert selection for incoming rows."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from signalbox.functions.text import matching_labels
from signalbox.schema import TEXT, NullKeyPolicy, TableSpec
from signalbox.scratch import materialize, materialize_with_metric

_MAX_KEY_RANGES = 64
_MAX_BROADCAST_HASHES = 2_000_000


def empty_strings_to_null(
    df: DataFrame, spec: TableSpec, filled: Sequence[str] = ()
) -> DataFrame:
    """Replace empty strings with null in the spec's text columns not known to be ``filled``."""
    text_columns = [
        name
        for name, dtype in spec.columns.items()
        if dtype == TEXT and name not in filled
    ]
    return df.replace("", None, text_columns)


def all_non_empty(spec: TableSpec, columns: Collection[str]) -> Column:
    """Build a predicate that none of the columns is null or empty. Supports Parquet pushdown."""
    predicates = [f"`{name}` IS NOT NULL" for name in columns]
    predicates += [f"`{name}` != ''" for name in columns if spec.columns[name] == TEXT]
    return expr(" AND ".join(predicates) or "true")


def get_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that have all required values, with empty strings replaced by null."""
    return empty_strings_to_null(
        df.filter(all_non_empty(spec, spec.required)), spec, spec.required
    )


def get_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that are missing a required value, in a schema shared by all tables."""
    missing_columns = matching_labels(
        {name: ~all_non_empty(spec, [name]) for name in sorted(spec.required)}
    )
    return df.filter(~all_non_empty(spec, spec.required)).select(
        lit(spec.name).alias("table_name"),
        "row_id",
        "delivery_no",
        missing_columns.alias("missing_columns"),
        to_json(struct(*spec.columns)).alias("record"),
    )


def first_per_key(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str] = ("row_id",),
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Spark also applies the rank filter within each input partition, so at most one row per key and
    partition is shuffled, even for heavily duplicated keys.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_delivery_sort_key(row: Column | None = None) -> Column:
    """Build a sort key for a row or struct: latest delivery first, then lowest ``row_id``."""
    delivery_no, row_id = (
        col(name) if row is None else row[name] for name in ("delivery_no", "row_id")
    )
    return struct(bitwise_not(delivery_no).alias("age"), row_id.alias("row_id"))


def deduplicate_with_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per null-safe key and add a ``copies`` count."""
    non_key_columns = [name for name in df.columns if name not in key]
    grouped_df = df.groupBy(*key).agg(
        min_by(struct(*non_key_columns), "row_id").alias("_first"),
        count("*").alias("copies"),
    )
    return grouped_df.select(*key, "_first.*", "copies").select(*df.columns, "copies")


def deduplicate_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate valid rows on the table's key, keeping the first to arrive."""
    return first_per_key(df, _dedup_key_columns(spec))


def get_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Deduplicate valid incoming rows against existing rows and earlier incoming rows.

    Existing keys are first semi-joined to the distinct incoming keys. For a small delivery this is
    a broadcast join, which avoids shuffling a large table to append a few rows.
    """
    if spec.null_keys is NullKeyPolicy.NEVER:
        key = list(spec.key)
        has_key = all_non_empty(spec, spec.key)
        keyed_df = incoming_df.filter(has_key)
        existing_keys_df = existing_df.select(*key).join(
            keyed_df.select(*key).distinct(), key, "left_semi"
        )
        new_df = first_per_key(keyed_df, key).join(existing_keys_df, key, "left_anti")
        return (
            new_df.unionByName(incoming_df.filter(~has_key))
            if spec.key_is_nullable
            else new_df
        )

    dedup_key = _dedup_key_struct(spec)
    with_dedup_key_df = incoming_df.withColumn("_identity", dedup_key)
    incoming_keys_df = with_dedup_key_df.select("_identity").distinct()
    existing_keys_df = existing_df.select(dedup_key.alias("_identity")).join(
        incoming_keys_df, "_identity", "left_semi"
    )
    new_df = first_per_key(with_dedup_key_df, ["_identity"]).join(
        existing_keys_df, "_identity", "left_anti"
    )
    return new_df.drop("_identity")


def prefilter_conflict_candidates(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    existing_row_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Prefilter incoming and existing rows without changing the result of :func:`get_new_rows`.

    For a small delivery, existing rows are filtered by the hash of the first key column. A large
    delivery is compared on keys alone, which avoids shuffling redelivered rows in full.
    """
    first_key_hash = xxhash64(spec.key[0])
    if 4 * incoming_df.count() < existing_row_count:
        incoming_hashes_df = incoming_df.select(
            first_key_hash.alias("_leading")
        ).distinct()
        hashes_df, hash_count = materialize_with_metric(incoming_hashes_df, count("*"))
        if hash_count <= _MAX_BROADCAST_HASHES:
            hash_matches = first_key_hash == col("_leading")
            return incoming_df, existing_df.join(
                broadcast(hashes_df), hash_matches, "left_semi"
            )
    return _exclude_existing_keys(incoming_df, existing_df, spec), existing_df.limit(0)


def get_rows_to_upsert(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the incoming rows to upsert, with the row each replaces, if any, as ``displaced``.

    For each key, the row that sorts lowest by ``precedence`` is kept. The upsert is therefore
    idempotent and independent of how rows are batched.
    """
    candidates_df = with_existing_row(
        first_per_key(incoming_df, key, precedence), existing_df, key
    )
    existing_row = col("displaced")
    existing_precedence = struct(
        *(existing_row[name].alias(name) for name in precedence)
    )
    return candidates_df.filter(
        existing_row.isNull() | (struct(*precedence) < existing_precedence)
    )


def with_existing_row(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the matching existing row, if any, as ``displaced``. Incoming keys must be unique."""
    incoming_keys_df = incoming_df.select(*key)
    matched_df = filter_by_value_ranges(existing_df, incoming_keys_df, key[0]).join(
        incoming_keys_df, list(key), "left_semi"
    )
    existing_row = struct(*existing_df.columns).alias("displaced")
    return incoming_df.join(matched_df.select(*key, existing_row), list(key), "left")


def filter_by_value_ranges(
    existing_df: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Filter a scan to a bounded number of ranges of ``column`` that cover all lookup values.

    With few values, each gets its own range. The filters are pushed down to Parquet, which skips
    files and pages of a table sorted by that column, so small lookups stay cheap on large tables.
    """
    if not existing_df.inputFiles():
        return existing_df
    values_df = (
        lookup_df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(_MAX_KEY_RANGES, column)
    )
    ranges = (
        values_df.groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (col(column).between(low, high) for _, low, high in ranges)
    return existing_df.filter(reduce(operator.or_, predicates, lit(False)))


def _exclude_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the incoming rows that do not conflict with an existing row.

    The new keys are materialized first so that Spark can broadcast them if they are small enough.
    """
    if spec.null_keys is not NullKeyPolicy.NEVER:
        dedup_key = _dedup_key_struct(spec)
        incoming_keys_df, existing_keys_df = (
            df.select(dedup_key.alias("_identity")) for df in (incoming_df, existing_df)
        )
        new_keys_df = materialize(
            incoming_keys_df.distinct().join(existing_keys_df, "_identity", "left_anti")
        )
        return incoming_df.join(new_keys_df, dedup_key == col("_identity"), "left_semi")

    key = list(spec.key)
    has_key = all_non_empty(spec, spec.key)
    keyed_df = incoming_df.filter(has_key)
    new_keys_df = materialize(
        keyed_df.select(*key)
        .distinct()
        .join(existing_df.select(*key), key, "left_anti")
    )
    new_df = keyed_df.join(new_keys_df, key, "left_semi")
    return (
        new_df.unionByName(incoming_df.filter(~has_key))
        if spec.key_is_nullable
        else new_df
    )


def _dedup_key_struct(spec: TableSpec) -> Column:
    """Wrap the deduplication key in a single join key. Struct fields are compared null-safely."""
    return struct(
        *(part.alias(f"part{n}") for n, part in enumerate(_dedup_key_columns(spec)))
    )


def _dedup_key_columns(spec: TableSpec) -> list[Column]:
    """Return expressions that are null-safe equal for two rows if and only if the rows conflict.

    The extra expressions for incomplete keys also keep those rows from skewing a shuffle.
    """
    key = [col(name) for name in spec.key]
    if not spec.key_is_nullable or spec.null_keys is NullKeyPolicy.WHEN_KEYS_EQUAL:
        return key
    if spec.null_keys is NullKeyPolicy.NEVER:
        fallback_columns = ["row_id"]
    else:
        fallback_columns = [name for name in spec.columns if name not in spec.key]
    is_incomplete = ~all_non_empty(spec, spec.key)
    return key + [when(is_incomplete, col(name)) for name in fallback_columns]
