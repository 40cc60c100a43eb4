"""Check physical plans for the optimizations that large feeds depend on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from signalbox import Store, open_feed, streaming
from signalbox.operators.keys import (
    filter_by_value_ranges,
    get_new_rows,
    get_rows_to_upsert,
)
from signalbox.operators.relational import lookup_join
from signalbox.plans import capacity, quality, reports, timetable
from signalbox.schema import STOP_TIMES, TABLES
from signalbox.sources import feed as feeds
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import read_rows, write_raw


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def test_peak_hours_prunes_columns_and_pushes_down_filters(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(reports.peak_hours(spark, sample))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1])
    assert columns == ["row_id", "trip_id", "stop_sequence", "departure_time"]
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(trip_id\)", plan)


def test_partial_deduplication_runs_before_shuffle(spark, sample):
    plan = executed_plan(reports.peak_hours(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning\(trip_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_morning_destinations_scans_each_table_once_and_avoids_global_sort(
    spark, sample
):
    plan = executed_plan(reports.morning_destinations(spark, sample))
    assert plan.count("FileScan") == 2
    assert "TakeOrderedAndProject" in plan


def test_deduplication_and_trip_windows_share_one_shuffle_and_sort(spark, sample):
    plan = executed_plan(quality.trip_time_audit(spark, sample))
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup_table(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 500).cast("string")
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(500).groupBy(col("id").cast("string").alias("key")).count()
    assert "skew=true" in executed_plan(lookup_join(skewed_df, lookup_df, "key"))


def count_scanned_rows(df):
    """Run the query and return the output row count of its first scan. AQE must be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("name", ["stop_times", "translations"])
def test_incoming_rows_are_reduced_before_every_shuffle(
    spark, sample, tmp_path, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    spec = TABLES[name]
    incoming_df = open_feed(spark, sample).accepted(name)
    stored_df = (
        Store(spark, str(tmp_path)).publish(stored=incoming_df.limit(50)).read("stored")
    )
    for result_df in (
        get_new_rows(incoming_df, stored_df, spec),
        get_rows_to_upsert(incoming_df, stored_df, spec.key, ["row_id"]),
    ):
        stages = [
            stage.split("FileScan")[:2]
            for stage in executed_plan(result_df).split("Exchange ")
        ]
        incoming_stages = [
            s[0]
            for s in stages
            if len(s) == 2 and "/stored/" not in s[1].split("\n")[0]
        ]
        assert incoming_stages and all(
            re.search("Aggregate|WindowGroupLimit", s) for s in incoming_stages
        )


def test_small_batch_prunes_stream_state_scan(spark, sample, tmp_path, settings):
    settings(
        {"spark.sql.adaptive.enabled": False, "spark.sql.maxMetadataStringLength": 1000}
    )
    streaming.stream_peak_hours(spark, sample, store=str(tmp_path))
    state_df = Store(spark, str(tmp_path)).read("live_peak_hours_counted")
    bounds = state_df.agg(F.min("trip_id"), F.max("trip_id")).first()
    batch_df = (
        open_feed(spark, sample)
        .accepted("stop_times")
        .filter(col("trip_id").isin(*bounds))
    )

    assert (
        0
        < count_scanned_rows(filter_by_value_ranges(state_df, batch_df, "trip_id"))
        < state_df.count() / 2
    )
    plan = executed_plan(
        get_rows_to_upsert(batch_df, state_df, STOP_TIMES.key, ["row_id"])
    )
    assert re.search(
        r"live_peak_hours_counted.*PushedFilters.*LessThanOrEqual\(trip_id", plan
    )


def test_platforms_are_filtered_before_counting_conflicts(spark, sample):
    downstream, upstream = executed_plan(
        capacity.platform_conflicts(spark, sample)
    ).split("MapInArrow")
    assert "Join" not in downstream and "LeftSemi" in upstream


def test_duplicate_calls_do_not_change_direct_connections_or_shuffle_count(
    spark, awkward, tmp_path
):
    calls = read_rows(awkward, "stop_times")
    call = next(call for call in calls if call["trip_id"] and call["stop_sequence"])
    duplicates = [{**call, "row_id": 10**6 + n} for n in range(401)]
    skewed_feed = write_raw(
        tmp_path, stop_times=calls + duplicates, stops=read_rows(awkward, "stops")
    )

    before_df, after_df = (
        timetable.direct_connections(spark, feed) for feed in (awkward, skewed_feed)
    )
    assert_same_rows(after_df, collect_rows(before_df))
    assert (
        executed_plan(after_df).count("Exchange ")
        == executed_plan(before_df).count("Exchange ")
        == 3
    )
