"""Tests that models beat baselines on held-out data, avoid label leakage and can be reloaded."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from signalbox import Store, open_feed
from signalbox.plans import models
from signalbox.plans.models.run_times import build_leg_features
from signalbox.plans.models.wheelchair import build_trip_features
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import query_duckdb, assert_same_rows, collect_rows
from tests.support.feeds import write_raw

LEGS_SQL = """
    SELECT trip_id, stop_sequence, row_id % 5 = 0, if(run_seconds > 0, run_seconds, NULL)
    FROM legs JOIN clean_trips USING (trip_id)
"""
LABELS_SQL = """
    SELECT
        trip_id,
        CASE wheelchair_accessible WHEN 1 THEN true WHEN 2 THEN false END AS known,
        known IS NOT NULL AND row_id % 5 = 0
    FROM clean_trips WHERE trip_id IS NOT NULL
"""
HOURLY_DEPARTURES_SQL = """
    SELECT station_id, departure // 3600 % 24, count(*) FROM calls
    WHERE station_id IS NOT NULL AND departure IS NOT NULL GROUP BY ALL
"""


def test_run_time_model_halves_mae_of_median_baseline(spark, larger_sample, tmp_path):
    legs = models.predict_leg_run_times(
        spark, larger_sample, store=str(tmp_path)
    ).collect()
    labeled = [leg for leg in legs if leg.actual_seconds]
    median = statistics.median(
        leg.actual_seconds for leg in labeled if not leg.held_out
    )
    held_out = [leg for leg in labeled if leg.held_out]
    mae = statistics.mean(
        abs(leg.predicted_seconds - leg.actual_seconds) for leg in held_out
    )
    baseline_mae = statistics.mean(abs(median - leg.actual_seconds) for leg in held_out)

    assert mae <= baseline_mae / 2
    metrics = Store(spark, str(tmp_path)).read("evaluation").first()
    assert metrics[1:] == pytest.approx((len(held_out), mae, baseline_mae))


def test_held_out_run_times_do_not_leak_into_training(spark, awkward, tmp_path):
    predictions_df = models.predict_leg_run_times(spark, awkward)
    assert_same_rows(
        predictions_df.drop("predicted_seconds"), query_duckdb(awkward, LEGS_SQL)
    )
    legs = predictions_df.collect()
    assert all(0 < leg.predicted_seconds < math.inf for leg in legs)

    tables = generate_edge_case_tables(seed=1)
    held_out_ids = {leg.trip_id for leg in legs if leg.held_out}
    for call in tables["stop_times"]:
        if call["trip_id"] in held_out_ids:
            call.update(departure_time="01:00:00", arrival_time="90:00:00")
    store = str(tmp_path / "model")
    models.predict_leg_run_times(spark, write_raw(tmp_path, **tables), store=store)
    model = models.RunTimeModel(Store(spark, store))
    rescored_df = model.predict(build_leg_features(open_feed(spark, awkward)))
    assert_same_rows(rescored_df.select(*predictions_df.columns), map(tuple, legs))


def test_wheelchair_model_beats_class_prior_baseline(spark, larger_sample):
    trips = models.predict_wheelchair_access(spark, larger_sample).collect()
    labeled = [trip for trip in trips if trip.known_accessible is not None]
    prior = statistics.mean(
        trip.known_accessible for trip in labeled if not trip.held_out
    )
    held_out = [trip for trip in labeled if trip.held_out]
    brier = statistics.mean(
        (trip.probability - trip.known_accessible) ** 2 for trip in held_out
    )
    assert brier <= 0.9 * statistics.mean(
        (prior - trip.known_accessible) ** 2 for trip in held_out
    )


def test_held_out_wheelchair_labels_do_not_leak_into_training(spark, awkward, tmp_path):
    predictions_df = models.predict_wheelchair_access(spark, awkward)
    assert_same_rows(
        predictions_df.drop("probability"), query_duckdb(awkward, LABELS_SQL)
    )
    assert (
        predictions_df.filter("probability BETWEEN 0 AND 1").count()
        == predictions_df.count()
    )

    tables = generate_edge_case_tables(seed=1)
    for trip in tables["trips"]:
        if trip["row_id"] % 5 == 0 and trip["wheelchair_accessible"] in (1, 2):
            trip["wheelchair_accessible"] = 3 - trip["wheelchair_accessible"]
    store = str(tmp_path / "model")
    models.predict_wheelchair_access(spark, write_raw(tmp_path, **tables), store=store)
    rescored_df = models.WheelchairModel(Store(spark, store)).predict(
        build_trip_features(spark, awkward)
    )
    assert_same_rows(
        rescored_df.select(*predictions_df.columns), collect_rows(predictions_df)
    )


def test_wheelchair_probability_defaults_to_half_without_labels(spark, tmp_path):
    feed = write_raw(tmp_path, trips=[{"trip_id": "T"}])
    assert collect_rows(models.predict_wheelchair_access(spark, feed)) == [
        ("T", None, False, 0.5)
    ]


def test_clusters_converge_and_beat_peak_period_baseline(
    spark, larger_sample, tmp_path
):
    counts = defaultdict(lambda: np.zeros(24))
    for station, hour, departures in query_duckdb(larger_sample, HOURLY_DEPARTURES_SQL):
        counts[station][hour] = departures
    rows = models.station_profile_clusters(
        spark, larger_sample, store=str(tmp_path)
    ).collect()
    assert {row[0]: row[1] for row in rows} == {
        s: c.sum() for s, c in counts.items() if c.sum() >= 20
    }

    hourly_counts = np.array([counts[row.station_id] for row in rows])
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    peak_period = hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = sum(
        profiles[peak_period == n].var(axis=0).sum() * (peak_period == n).sum()
        for n in set(peak_period)
    )

    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_sq_distances
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert sum(row.squared_distance for row in rows) <= baseline_sse
    saved = (
        Store(spark, str(tmp_path))
        .read("cluster_profiles")
        .orderBy("cluster_no")
        .collect()
    )
    assert np.array([row.shares for row in saved]) == pytest.approx(centroids)


def test_cluster_count_is_capped_at_distinct_profile_count(spark, tmp_path):
    hours = {"A": 7, "B": 7, "C": 7, "D": 8}
    calls = [
        {
            "trip_id": stop,
            "stop_sequence": n,
            "stop_id": stop,
            "departure_time": f"{hour + n % 3}:00:00",
        }
        for stop, hour in hours.items()
        for n in range(21)
    ]
    feed = write_raw(
        tmp_path, stop_times=calls, stops=[{"stop_id": stop} for stop in hours]
    )
    labels = {
        row.station_id: row.cluster_no
        for row in models.station_profile_clusters(spark, feed).collect()
    }
    assert labels["A"] == labels["B"] == labels["C"] != labels["D"]
