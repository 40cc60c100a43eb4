"""Reports on the distribution of station traffic across platforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from signalbox.defaults import CENTRAL_STATION_NAMES
from signalbox.functions.numbers import percent
from signalbox.functions.text import contains_any
from signalbox.operators.relational import top_k
from signalbox.plans import views
from signalbox.scratch import materialize
from signalbox.sources.feed import Source, open_feed


def station_platforms(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each stop to its direct parent station, excluding stops without one."""
    return views.child_stops(open_feed(spark, source))


def busiest_platforms(
    spark: SparkSession,
    source: Source,
    *,
    station_names: Sequence[str] = CENTRAL_STATION_NAMES,
    k: int = 3,
) -> DataFrame:
    """Find the platforms with the most calls at a station, matching any variant of its name.

    A station matches if its name contains any of ``station_names``, ignoring ASCII case. Counts
    are summed by platform code across matching stations. When the source is a store, only calls at
    those platforms are read, using the copy sorted by stop.
    """
    feed = open_feed(spark, source)
    platforms = views.platforms(feed).filter(
        contains_any(col("station_name"), station_names)
    )
    per_code = (
        _count_calls_per_platform(
            feed.table_around("stop_times", platforms, "stop_id"), platforms
        )
        .groupBy("platform_code")
        .agg(F.sum("call_count").alias("departure_count"))
    )
    return top_k(per_code, k, desc("departure_count"), "platform_code")


def top_platforms_per_station(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Rank the busiest platforms of every station, each with its share of the station's calls."""
    feed = open_feed(spark, source)
    per_code = materialize(
        _count_calls_per_platform(feed.table("stop_times"), views.platforms(feed))
        .groupBy("station_id", "platform_code", "station_name")
        .agg(F.sum("call_count").alias("call_count"))
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        desc("call_count"), "platform_code"
    )
    ranked = per_code.withColumn("rank", row_number().over(rank_window))
    totals = per_code.groupBy("station_id").agg(
        F.sum("call_count").alias("station_calls")
    )
    return (
        ranked.filter(col("rank") <= k)
        .join(totals, "station_id")
        .select(
            "station_id",
            "platform_code",
            "station_name",
            col("rank").cast("bigint").alias("platform_rank"),
            "call_count",
            percent(col("call_count"), col("station_calls")).alias("share_pct"),
        )
    )


def _count_calls_per_platform(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return platforms with ``call_count``, pre-aggregating to avoid join skew from busy stops."""
    per_stop = calls.groupBy("stop_id").agg(count("*").alias("call_count"))
    return per_stop.join(platforms, "stop_id")
