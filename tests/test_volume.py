"""Jobs minimize shuffles of large tables without changing their results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from signalbox import open_feed
from signalbox.limits import MAX_GROUP_ROWS
from signalbox.operators.keys import prefilter_conflict_candidates, get_new_rows
from signalbox.plans import models, network, publishing, quality, timetable, views
from signalbox.schema import STOP_TIMES, TABLES, TABLES_WITH_NULL_SAFE_TRANSFERS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import table, write_raw

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def shuffled_columns(df):
    """Return the shuffled column names in a DataFrame's plan, listed once per shuffle."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        name
        for columns in exchange_inputs
        for name in set(re.findall(r"(\w+)#", columns))
    ]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the shuffled column names of every Parquet or CSV write during a test."""
    column_names = []

    def spy_on_write(write):
        def wrapper(writer, *args, **options):
            column_names.extend(shuffled_columns(writer._df))
            write(writer, *args, **options)

        return wrapper

    for method in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on_write(getattr(DataFrameWriter, method))
        )
    return column_names


@pytest.fixture(scope="module")
def regular(tmp_path_factory):
    """Write a synthetic one-day feed of 2,000 trips with three calls each, plus one orphan call."""
    trips = [f"T{n**9 % 10**18}-{n}" for n in range(2_000)]
    calls = [
        (trip, seq, f"P{(n + seq) % 500:03d}", f"0{seq}:00:00", f"0{seq}:01:00")
        for n, trip in enumerate(trips)
        for seq in range(3)
    ]
    calls.append(("unlisted", 0, "P000", None, None))
    return write_raw(
        tmp_path_factory.mktemp("regular"),
        agency=[{"agency_id": "A"}],
        routes=table("route_id agency_id", ("R", "A")),
        calendar=[{"service_id": "S"}],
        calendar_dates=table("service_id date exception_type", ("S", "20240116", 1)),
        trips=[{"trip_id": trip, "route_id": "R", "service_id": "S"} for trip in trips],
        stops=[{"stop_id": f"P{n:03d}"} for n in range(500)],
        stop_times=table(
            "trip_id stop_sequence stop_id arrival_time departure_time", *calls
        ),
    )


def values_by_file(df, column):
    return [pq.read_table(file)[column].to_pylist() for file in sorted(df.inputFiles())]


def test_small_batch_prefilters_stored_calls_by_trip(spark, regular):
    stored_df = open_feed(spark, regular).raw("stop_times")
    incoming_df = stored_df.filter("row_id <= 3").withColumn(
        "stop_sequence", col("stop_sequence") + 1
    )
    incoming_df, candidates_df = prefilter_conflict_candidates(
        incoming_df, stored_df, STOP_TIMES, stored_df.count()
    )
    assert candidates_df.count() == 3
    assert collect_rows(
        get_new_rows(incoming_df, candidates_df, STOP_TIMES).select("row_id")
    ) == [(3,)]


def test_conflict_detection_shuffles_calls_once(spark, regular, settings, shuffled):
    settings(NO_BROADCAST)
    columns = shuffled_columns(quality.skipped_row_conflicts(spark, regular))
    assert (shuffled, columns.count("stop_sequence")) == ([], 1)


def test_skewed_key_conflicts_all_reference_first_row(spark, tmp_path, settings):
    settings(
        {MAX_GROUP_ROWS: 2, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    duplicates = [("T", 1, "A", -0.0), ("T", 1, None, 0.0)] * 20
    calls = table("trip_id stop_sequence stop_id shape_dist_traveled", *duplicates)
    result_df = quality.skipped_row_conflicts(
        spark, write_raw(tmp_path, stop_times=calls)
    )
    assert sorted(collect_rows(result_df)) == [
        ("stop_times", n, 1, ["stop_id"]) for n in range(2, 41, 2)
    ]


def test_export_shuffles_individual_calls_once(spark, regular, settings, shuffled):
    settings({**NO_BROADCAST, MAX_GROUP_ROWS: 3_000})
    counts = dict(
        collect_rows(publishing.export_agency_feeds(spark, regular).drop("agency_id"))
    )
    assert (counts["trips"], counts["stops"], counts["stop_times"]) == (
        2_000,
        500,
        6_000,
    )
    assert shuffled.count("arrival_time") == 1


def assert_narrowing_preserves_new_rows(incoming_df, spec):
    stored_df = incoming_df.filter("row_id % 3 > 0")
    filtered_df, candidates_df = prefilter_conflict_candidates(
        incoming_df, stored_df, spec, stored_df.count()
    )
    assert filtered_df.count() < incoming_df.count() and candidates_df.isEmpty()
    expected = collect_rows(get_new_rows(incoming_df, stored_df, spec).select("row_id"))
    assert_same_rows(
        get_new_rows(filtered_df, candidates_df, spec).select("row_id"), expected
    )


@pytest.mark.parametrize("name", ["stop_times", "transfers"])
def test_prefilter_drops_redelivered_rows_by_key(spark, awkward, name):
    assert_narrowing_preserves_new_rows(
        open_feed(spark, awkward).accepted(name), TABLES[name]
    )


@pytest.mark.parametrize("name", ["transfers", "translations"])
def test_prefilter_drops_redelivered_rows_by_null_safe_key(spark, awkward, name):
    spec = TABLES_WITH_NULL_SAFE_TRANSFERS[name]
    assert_narrowing_preserves_new_rows(open_feed(spark, awkward).accepted(name), spec)


def test_legs_are_joined_to_estimates_once(spark, regular, settings, shuffled):
    settings(NO_BROADCAST)
    predictions_df = models.predict_leg_run_times(spark, regular)
    assert collect_rows(predictions_df.groupBy("predicted_seconds").count()) == [
        (3_540, 4_000)
    ]
    assert (shuffled + shuffled_columns(predictions_df)).count("stop_sequence") == 2


def test_short_trip_ids_map_one_to_one_to_original_ids(spark, awkward, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    feed = open_feed(spark, awkward)
    calls_df = feed.with_short_trip_ids(
        views.calls(feed).withColumn("name", col("trip_id"))
    )
    short_ids, original_ids = zip(
        *set(collect_rows(calls_df.select("trip_id", "name"))), strict=True
    )
    assert len(short_ids) == len(set(short_ids)) == len(set(original_ids)) > 1
    assert all(isinstance(short_id, int) for short_id in short_ids)


def test_fewest_rides_looks_up_stations_once_per_stop_pattern(
    spark, tmp_path, monkeypatch
):
    calls = [(f"T{n}", seq, stop) for n in range(50) for seq, stop in enumerate("AXB")]
    feed = write_raw(
        tmp_path,
        stop_times=table("trip_id stop_sequence stop_id", *calls),
        stops=[{"stop_id": "A"}, {"stop_id": "B"}],
    )
    input_counts = []
    original_with_station = views.with_station

    def with_station_spy(df, *args):
        input_counts.append(df.count())
        return original_with_station(df, *args)

    monkeypatch.setattr(views, "with_station", with_station_spy)
    assert_same_rows(
        network.fewest_rides_from_hub(spark, feed, hub="A"), [("A", 0), ("B", 1)]
    )
    assert input_counts == [3]


def test_interchange_waits_shuffles_one_row_per_call(spark, regular, settings):
    settings(NO_BROADCAST)
    columns = shuffled_columns(timetable.interchange_waits(spark, regular))
    assert (columns.count("departs"), columns.count("leaves")) == (0, 2)
