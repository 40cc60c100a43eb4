"""Size thresholds above which a job splits its work, e.g. spreading a skewed key across tasks.

All can be overridden in the Spark session config. They affect the execution plan, never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.signalbox.maxGroupRows"
MAX_PLACE_ROWS = "spark.signalbox.maxPlaceRows"
MAX_SEARCH_ROWS = "spark.signalbox.maxSearchRows"
MAX_SORT_ROWS = "spark.signalbox.maxSortRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for a trip, block or other ordered group in one window partition."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "20000"))


def max_place_rows(spark: SparkSession) -> int:
    """Return the skew threshold for one task, in calls or trips per stop, station or operator."""
    return int(spark.conf.get(MAX_PLACE_ROWS, "500000"))


def max_search_rows(spark: SparkSession) -> int:
    """Return the maximum number of (origin, call) pairs per pass of the journey search."""
    return int(spark.conf.get(MAX_SEARCH_ROWS, "50000000"))


def num_sort_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count that uses every core and lets each partition sort in memory."""
    min_partitions = math.ceil(num_rows / int(spark.conf.get(MAX_SORT_ROWS, "2500000")))
    return max(min_partitions, spark.sparkContext.defaultParallelism)
