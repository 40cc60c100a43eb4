"""Aggregate fingerprints for comparing groups of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

_HASH_COUNT = 2


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent, null-safe fingerprint.

    Rows in a group must be distinct on ``columns``; include a position to compare sequences.
    The result is the row count and a 128-bit hash, so it combines map-side in constant space. The
    probability of any collision among a trillion groups is about one in 10**15.
    """
    # Spark's hash skips nulls, so null flags are needed to distinguish (null, 1) from (1, null).
    inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hashes = [
        bit_xor(xxhash64(lit(i), *inputs)).alias(f"word{i}") for i in range(_HASH_COUNT)
    ]
    return struct(count("*").alias("size"), *hashes)
