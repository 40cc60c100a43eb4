"""Tests that each job with a SQL definition returns the same result as that query."""

import pytest

from signalbox.definitions import load_definitions
from signalbox.jobs import JOBS
from signalbox.plans.loading.tables import get_or_load_store
from tests.support.compare import assert_matches_sql
from tests.support.feeds import read_rows, write_raw

DEFINITIONS = load_definitions()

# Together, these jobs cover every query plan specific to skewed keys.
SPLITTING_JOBS = [
    "block_layovers",
    "interchange_waits",
    "interpolate_call_times",
    "peak_vehicles",
    "platform_conflicts",
    "platform_peak_window",
    "route_headways",
    "stop_patterns",
    "trip_time_audit",
    "trip_version_history",
]

HEADLINE_REPORTS = [
    "peak_hours",
    "busiest_platforms",
    "morning_destinations",
    "service_frequency",
    "amenity_coverage",
]


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition_on_edge_cases(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), DEFINITIONS[name], awkward)


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("name", SPLITTING_JOBS)
def test_splitting_skewed_keys_preserves_results(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), DEFINITIONS[name], awkward)


@pytest.mark.usefixtures("everything_is_large")
def test_direct_connections_handles_single_long_trip(spark, awkward, tmp_path):
    calls = [
        {**call, "trip_id": "long", "stop_sequence": sequence}
        for sequence, call in enumerate(read_rows(awkward, "stop_times"))
    ]
    feed = write_raw(tmp_path, stop_times=calls, stops=read_rows(awkward, "stops"))
    name = "direct_connections"
    assert_matches_sql(JOBS[name](spark, feed), DEFINITIONS[name], feed)


@pytest.fixture(scope="module")
def sample_store(spark, sample):
    return get_or_load_store(spark, sample).folder.path


@pytest.mark.parametrize(
    "name", [*HEADLINE_REPORTS, "trip_summaries", "segment_run_times"]
)
def test_store_results_match_raw_feed(spark, sample, sample_store, name):
    assert_matches_sql(JOBS[name](spark, sample_store), DEFINITIONS[name], sample)
