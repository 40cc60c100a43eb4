"""Helpers for creating, joining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalbox.functions.numbers import percent


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame of literals, such as names or counts, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    Skew join optimization requires both sides to be read directly from a shuffle, which Spark would
    skip for a table just grouped by the join key. Recomputing the key forces that shuffle.
    """
    key_columns = [join_key] if isinstance(join_key, str) else list(join_key)
    rekeyed_df = lookup_df.withColumn(
        key_columns[0], greatest(key_columns[0], key_columns[0])
    )
    return df.join(rekeyed_df, key_columns, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: Sequence[str],
    rows_per_lane: int = 1_000,
) -> DataFrame:
    """Inner-join with salting, for join keys that may be skewed on both sides.

    Spark detects skew from a task's input size, but here it is the output that explodes. The right
    rows of a hot key are therefore hashed into salt buckets (lanes), and its left rows are
    replicated to every bucket.
    """
    bucket_counts_df = right_df.groupBy(*join_key).agg(
        ceil(count("*") / rows_per_lane).alias("_lanes")
    )
    hot_keys_df = bucket_counts_df.where(col("_lanes") > 1)
    num_buckets = coalesce("_lanes", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, join_key, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    replicated_df = with_salt(left_df, explode(sequence(lit(0), num_buckets - 1)))
    salted_df = with_salt(right_df, pmod(xxhash64(*right_df.columns), num_buckets))
    return replicated_df.join(salted_df, [*join_key, "_lane"]).drop("_lane")


def with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name so that the same table can be joined to both sides of a pair."""
    return df.toDF(*(prefix + name for name in df.columns))


def top_k(df: DataFrame, k: int, order_by: Column, tie_breaker: str) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``. Each task emits only its top ``k``."""
    return df.orderBy(order_by, tie_breaker).limit(k)


def count_with_share(
    df: DataFrame, category_col: str, count_col: str, share_col: str
) -> DataFrame:
    """Return row counts and percentages per category, largest first. Assumes low cardinality."""
    counts_df = df.groupBy(category_col).agg(count("*").alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy())
    return counts_df.withColumn(share_col, percent(col(count_col), total)).orderBy(
        desc(count_col), category_col
    )
