"""The summary function receives complete, sorted timelines regardless of Arrow batch boundaries."""

import numpy as np
from pyspark.sql.functions import col, dayofmonth, lit, when

from signalbox.operators.timelines import summarize_timelines
from tests.support.compare import assert_same_rows


def test_timelines_spanning_arrow_batches_are_not_split(spark, settings):
    settings({"spark.sql.shuffle.partitions": 1})
    second = col("id")
    events_df = spark.range(400_000).select(
        when(second >= 250_000, second % 3).alias("place"),
        lit(0).alias("period"),
        when(second % 2 == 0, 0b11).otherwise(0b01).cast("bigint").alias("days"),
        second.alias("second"),
    )

    def count_and_check_order(day):
        out_of_order = np.diff(day.columns["second"], prepend=0) < 0
        out_of_order[day.starts] = False
        return [
            day.reduce(np.add, np.ones_like(day.number)),
            day.reduce(np.add, out_of_order),
        ]

    result_df = summarize_timelines(
        events_df, ["place"], ["second"], count_and_check_order, ["n", "back"]
    )
    event_counts = {None: 250_000, 0: 50_000, 1: 50_000, 2: 50_000}
    assert_same_rows(
        result_df.withColumn("date", dayofmonth("date")),
        [
            (place, 5 + day, count >> day, 0)
            for place, count in event_counts.items()
            for day in (0, 1)
        ],
    )
