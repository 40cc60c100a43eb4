"""Approximate distinct counts, quantiles and frequent items using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from signalbox.plans import views
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store

_TRIP_SKETCHES_TABLE = "station_trip_sketches"

# 2**12 registers: at most about 4 KB per sketch, and a standard error of 1.6%.
_HLL_REGISTER_BITS = 12

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def approx_station_trips(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Estimate the distinct trip count per station across all deliveries added to a store.

    Appends one HyperLogLog sketch per station and delivery to the store, then computes the
    estimates from the stored sketches alone. Incremental runs need only the new delivery, and
    reprocessing a delivery does not change the estimates.
    """
    feed = open_feed(spark, source)
    target = Store(spark, store)
    stop_sketches = (
        feed.raw("stop_times")
        .filter(col("trip_id") != "")
        .groupBy("stop_id", "delivery_no")
        .agg(hll_sketch_agg("trip_id", _HLL_REGISTER_BITS).alias("sketch"))
    )
    station_sketches = (
        views.with_station(stop_sketches, feed)
        .groupBy("station_id", "delivery_no")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    with target.transaction() as txn:
        txn.append(_TRIP_SKETCHES_TABLE, station_sketches)
    return (
        target.read(_TRIP_SKETCHES_TABLE)
        .groupBy("station_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_trips"))
    )


def approx_run_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of run times per agency and route type."""
    feed = open_feed(spark, source)
    percentiles = (50, 90, 99)
    legs = feed.with_trip(views.legs(feed).filter(col("run_seconds") >= 0), "route_id")
    quantiles = percentile_approx(
        "run_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        views.with_route_columns(legs, feed, "agency_id", "route_type")
        .groupBy("agency_id", "route_type")
        .agg(
            count("*").alias("leg_count"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def approx_busiest_segments(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find the stop-to-stop segments that account for at least ``min_share`` of all legs.

    Uses a frequent-items sketch instead of exact counts. The sketch is sized to keep the error
    below 10% of the threshold, so there are no false negatives and no segment below 80% of the
    threshold is reported.
    """
    legs = views.legs(open_feed(spark, source)).dropna(
        subset=["from_stop_id", "to_stop_id"]
    )
    # The sketch's error is at most 3.5 * total legs / slots, with one slot per tracked item.
    max_items_tracked = lit(math.ceil(35 / min_share))
    top_k = lit(math.ceil(1 / (0.8 * min_share)))
    segment = to_json(array("from_stop_id", "to_stop_id"))
    salted_legs = legs.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = salted_legs.groupBy("merge_group").agg(
        count("*").alias("legs"),
        call_function("approx_top_k_accumulate", segment, max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant: a global aggregate also runs on empty input, where the combine fails.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("legs").alias("legs"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    stop_ids = from_json("item", "array<string>")
    return (
        merged_sketch.select("legs", inline(frequent_items))
        .filter(col("count") >= 0.9 * min_share * col("legs"))
        .select(
            stop_ids[0].alias("from_stop_id"),
            stop_ids[1].alias("to_stop_id"),
            col("count").alias("approx_legs"),
        )
    )
