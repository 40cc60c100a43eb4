"""Spatial and set similarity self-joins that avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from signalbox.functions.fingerprints import set_fingerprint
from signalbox.functions.geo import cartesian_m, distance_m
from signalbox.limits import max_group_rows
from signalbox.operators.ordered import with_running_aggregates, row_index
from signalbox.operators.relational import (
    salted_join,
    lookup_join,
    union_all,
    with_prefix,
)
from signalbox.scratch import materialize, materialize_with_metric

# Tolerance for the candidate filters, so that rounding errors never drop a matching pair.
_EPSILON = 1e-6


def find_pairs_within_distance(
    points_df: DataFrame, max_distance_m: float
) -> DataFrame:
    """Find pairs ``a_id`` < ``b_id`` of points (``id``, ``position``) within ``max_distance_m``.

    Points are bucketed into a 3D grid with cells twice as wide as the distance. A chord is never
    longer than its arc, so all matches for a point lie in the eight surrounding cells, even at the
    poles and the antimeridian.
    """
    axes = dict(zip("xyz", cartesian_m(col("position")), strict=True))
    radius = max_distance_m + _EPSILON

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * radius))

    indexed_df = points_df.withColumns(
        {axis: to_cell_index(value) for axis, value in axes.items()}
    )
    probes_df = points_df.withColumns(axes)
    for axis in axes:
        nearby_cells = sequence(
            to_cell_index(col(axis) - radius), to_cell_index(col(axis) + radius)
        )
        probes_df = probes_df.withColumn(axis, explode(nearby_cells))
    a_df = probes_df.toDF("a_id", "a_position", *axes)
    b_df = indexed_df.toDF("b_id", "b_position", *axes)
    distance = distance_m(col("a_position"), col("b_position"))
    return (
        salted_join(a_df, b_df, list(axes))
        .filter((col("a_id") < col("b_id")) & (distance <= max_distance_m))
        .select("a_id", "b_id", distance.alias("distance_m"))
    )


def find_similar_sets(
    members_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all set pairs ``a_id`` < ``b_id`` with Jaccard ``similarity`` of at least ``threshold``.

    ``members_df`` must have distinct (``id``, ``item``) rows. Identical sets are deduplicated
    before comparison. The result also includes the intersection size as ``shared``.
    """
    members_df = materialize(members_df)
    sets_df = materialize(
        members_df.groupBy("id")
        .agg(set_fingerprint("item").alias("content"))
        .filter(col("content.size") >= min_size)
    )
    distinct_sets_df, max_set_size = materialize_with_metric(
        sets_df.groupBy("content").agg(F.min("id").alias("kind")), F.max("content.size")
    )
    items_df = lookup_join(
        members_df.withColumnRenamed("id", "kind"),
        distinct_sets_df.select("kind", "content.size"),
        "kind",
    )
    sliced = (max_set_size or 0) > max_group_rows(members_df.sparkSession)
    candidates_df = _find_candidate_pairs(items_df, threshold, sliced=sliced)

    candidate_items_df = lookup_join(
        candidates_df, members_df.toDF("a_kind", "item"), "a_kind"
    )
    overlaps_df = (
        lookup_join(
            candidate_items_df, members_df.toDF("b_kind", "item"), ["b_kind", "item"]
        )
        .groupBy(*candidates_df.columns)
        .agg(count("*").alias("shared"))
    )
    overlap = col("shared")
    similar_df = overlaps_df.select(
        "a_kind",
        "b_kind",
        overlap,
        (overlap / (col("a_size") + col("b_size") - overlap)).alias("similarity"),
    ).filter(col("similarity") >= threshold)
    identical_df = distinct_sets_df.select(
        "kind", "kind", "content.size", lit(1.0)
    ).toDF(*similar_df.columns)

    pairs_df = union_all([similar_df, identical_df])
    id_mapping_df = lookup_join(sets_df, distinct_sets_df, "content").select(
        "kind", "id"
    )
    for prefix in ("a_", "b_"):
        pairs_df = salted_join(
            pairs_df, with_prefix(id_mapping_df, prefix), [f"{prefix}kind"]
        )
    is_canonical_pair = (col("a_kind") != col("b_kind")) | (col("a_id") < col("b_id"))
    return pairs_df.filter(is_canonical_pair).select(
        least("a_id", "b_id").alias("a_id"),
        greatest("a_id", "b_id").alias("b_id"),
        "shared",
        "similarity",
    )


def _find_candidate_pairs(
    items_df: DataFrame, threshold: float, *, sliced: bool
) -> DataFrame:
    """Generate candidate pairs of similar sets, smaller set first, with no false negatives.

    With items sorted by ascending frequency, similar sets must share an item in their prefixes.
    Frequent items sort last and so do not generate candidates (prefix and positional filtering,
    from Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    """
    item_counts_df = items_df.groupBy("item").agg(count("*").alias("holders"))
    ranked_df = with_running_aggregates(
        lookup_join(items_df, item_counts_df, "item"),
        ["kind"],
        ["holders", "item"],
        sliced=sliced,
        rarer=row_index(),
    )
    suffix_length = (col("size") - col("rarer")).alias("left")
    suffix_lengths_df = materialize(
        ranked_df.select("item", "kind", "size", suffix_length)
    )

    def get_prefix_items(side: str, min_overlap_ratio: float) -> DataFrame:
        is_in_prefix = col("left") >= min_overlap_ratio * col("size") - _EPSILON
        return with_prefix(
            suffix_lengths_df.filter(is_in_prefix), side
        ).withColumnRenamed(f"{side}item", "item")

    a_size, b_size = col("a_size"), col("b_size")
    min_overlap = threshold / (1 + threshold) * (a_size + b_size) - _EPSILON
    smaller_df = get_prefix_items("a_", 2 * threshold / (1 + threshold))
    larger_df = get_prefix_items("b_", threshold)
    return (
        salted_join(larger_df, smaller_df, ["item"])
        .filter(
            (a_size < b_size) | ((a_size == b_size) & (col("a_kind") < col("b_kind")))
        )
        .filter(least("a_left", "b_left") >= min_overlap)
        .select("a_kind", "b_kind", a_size, b_size)
        .distinct()
    )
