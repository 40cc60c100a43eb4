"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints are within a given distance if and only if some *variant* is within half that
distance of both. Each fingerprint is therefore expanded into its Hamming ball (2,081 variants for
a distance of four), and fingerprints are matched on equal variants.

The shuffle key, or *shard*, is a variant's bit prefix. A fingerprint's variants in the same shard
are shuffled as one row, and the receiving task enumerates the remaining bits. This shuffles 79 rows
instead of 2,081. A shard with too many variants, due to corpus size or fingerprint skew, is split
using a longer prefix, up to the full variant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit, shiftleft, shiftright

from signalbox.llm.arrays import has_equal_neighbour, run_offsets
from signalbox.llm.tasks import coalesce_batches, checkpoint_and_count
from signalbox.llm.union_find import EDGE_SCHEMA, EDGES_PER_TASK, spanning_edges
from signalbox.operators.relational import lookup_join, union_all

VARIANTS_PER_SHARD = 1_000_000

# Variant bits not covered by the shard key at each level, from an empty key to the full variant.
_REMAINING_BITS = (64, 52, 46, 40, 34, 24, 12, 0)


def find_hamming_edges(
    df: DataFrame, max_distance: int, variants_per_shard: int = VARIANTS_PER_SHARD
) -> DataFrame:
    """Return edges that connect ``fingerprint`` values within the given Hamming distance.

    Fingerprints are deduplicated first, and those sharing a variant are linked to a single
    representative. This gives the same connected components without generating all pairs.
    """
    radius = (max_distance + 1) // 2
    distinct_df, _ = checkpoint_and_count(df.select("fingerprint").distinct())
    # The input is tiny relative to its expansion, so its file splits give too few partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded_df = distinct_df.repartition(num_partitions, "fingerprint").withColumn(
        "flips", lit(0).cast("long")
    )

    shard_dfs = []
    for prev_remaining_bits, remaining_bits in pairwise(_REMAINING_BITS):
        expanded_df = _expand_bit_flips(
            expanded_df, range(remaining_bits, prev_remaining_bits), radius
        )
        variant_count = F.sum(_hamming_ball_size(remaining_bits, radius)).alias(
            "variants"
        )
        sizes_df = expanded_df.groupBy("shard").agg(variant_count)
        oversized_df, num_oversized = checkpoint_and_count(
            sizes_df.filter(col("variants") > variants_per_shard)
        )
        if not num_oversized or not remaining_bits:
            shard_dfs.append(expanded_df)
            break
        shard_dfs.append(lookup_join(expanded_df, oversized_df, "shard", "left_anti"))
        expanded_df, _ = checkpoint_and_count(
            lookup_join(expanded_df, oversized_df, "shard", "left_semi")
        )

    sharded_df = union_all(shard_dfs).select("shard", "open_bits", "fingerprint")
    find_edges = partial(_find_shard_edges, max_distance=max_distance)
    return (
        sharded_df.repartition(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _expand_bit_flips(df: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode ``flips`` over ``bits`` up to the radius, and set ``shard`` to the longer prefix."""
    masks = lit(_generate_flip_masks(bits, radius).view(np.int64))
    extra_flips = explode(
        F.slice(masks, 1, _hamming_ball_size(len(bits), radius).cast("int"))
    )
    flips = col("flips").bitwiseOR(col("more"))
    variant = col("fingerprint").bitwiseXOR(flips)
    return df.withColumn("more", extra_flips).select(
        "fingerprint",
        flips.alias("flips"),
        shiftleft(shiftright(variant, bits.start), bits.start).alias("shard"),
        lit(bits.start).cast("byte").alias("open_bits"),
    )


def _hamming_ball_size(num_bits: int, radius: int) -> Column:
    """Return the Hamming ball size over ``num_bits`` bits for each row's remaining radius."""
    sizes = [
        sum(comb(num_bits, n) for n in range(radius - used + 1))
        for used in range(radius + 1)
    ]
    return lit(np.array(sizes, np.int64))[bit_count("flips")]


def _generate_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of the given bits set, by ascending popcount."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _find_shard_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    radius = (max_distance + 1) // 2
    masks = {
        bits: _generate_flip_masks(range(bits), radius) for bits in _REMAINING_BITS[1:]
    }
    edge_batches = (
        _find_collision_edges(*_generate_variants(table, masks, radius), max_distance)
        for table in _rebatch_by_shard(batches)
    )
    for edges in coalesce_batches(edge_batches, EDGES_PER_TASK):
        yield spanning_edges(edges["node"].to_numpy(), edges["other"].to_numpy())


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 2_000
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by shard into small tables, without splitting any shard."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            shards = chunk["shard"].to_numpy()
            last_shard_start = int(np.searchsorted(shards, shards[-1]))
            if last_shard_start or (
                buffered and buffered[0]["shard"][0].as_py() != shards[0]
            ):
                yield pa.Table.from_batches([*buffered, chunk[:last_shard_start]])
                buffered = []
            buffered.append(chunk[last_shard_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _generate_variants(
    table: pa.Table, masks: dict[int, np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the rows into all their variants, returning each with its source fingerprint."""
    shards, fingerprints = (
        table[name].to_numpy().view(np.uint64) for name in ("shard", "fingerprint")
    )
    remaining_bits = table["open_bits"].to_numpy().astype(np.uint64)
    centres = shards | (
        fingerprints & ((np.uint64(1) << remaining_bits) - np.uint64(1))
    )
    flip_counts = np.bitwise_count(centres ^ fingerprints)
    variants, source_fingerprints = [], []
    for num_bits in np.unique(remaining_bits).tolist():
        for num_flips in range(radius + 1):
            row_mask = (remaining_bits == num_bits) & (flip_counts == num_flips)
            flips = masks[num_bits][
                np.bitwise_count(masks[num_bits]) <= radius - num_flips
            ]
            variants.append((centres[row_mask, None] ^ flips).ravel())
            source_fingerprints.append(np.repeat(fingerprints[row_mask], len(flips)))
    return np.concatenate(variants), np.concatenate(source_fingerprints)


def _find_collision_edges(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link fingerprints sharing a variant to the one nearest that variant, verifying the distance.

    If ``max_distance`` is even, all fingerprints sharing a variant match each other. If it is odd,
    a matching pair shares a variant strictly within the radius of one of the two, and all
    fingerprints with that variant match the nearest one.
    """
    order = np.argsort(variants)
    collision_indices = order[has_equal_neighbour(variants[order])]
    variants = variants[collision_indices]
    fingerprints = fingerprints[collision_indices]
    fingerprints = fingerprints[
        np.lexsort((fingerprints, np.bitwise_count(variants ^ fingerprints), variants))
    ]
    offsets = run_offsets(variants)
    nearest = np.repeat(fingerprints[offsets[:-1]], np.diff(offsets))
    is_match = np.bitwise_count(fingerprints ^ nearest) <= max_distance
    return spanning_edges(
        fingerprints[is_match].view(np.int64), nearest[is_match].view(np.int64)
    )
