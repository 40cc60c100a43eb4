"""Boundary condition tests for jobs, using timetables small enough to verify by hand."""

from datetime import date

from signalbox.plans import capacity, network, publishing, quality, timetable
from tests.support.compare import assert_same_rows
from tests.support.feeds import table, write_raw

TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 1, day) for day in (16, 17, 18))
SERVICE_DATES = table(
    "service_id date exception_type",
    ("tue", "20240116", 1),
    ("wed", "20240117", 1),
    ("both", "20240116", 1),
    ("both", "20240117", 1),
)


def build_feed(folder, trips, /, **tables):
    """Write a raw feed from ``"trip service route": "stop time, stop arrival departure, ..."``.

    A stop ID such as ``X/1`` denotes platform 1 of station ``X``.
    """
    calls = [
        (trip_spec.split()[0], sequence, stop, times[0], times[-1])
        for trip_spec, schedule in trips.items()
        for sequence, (stop, *times) in enumerate(map(str.split, schedule.split(",")))
    ]
    stops = [
        (s, *(s.split("/") if "/" in s else (None, None)))
        for s in {c[2] for c in calls}
    ]
    base = {
        "trips": table("trip_id service_id route_id", *map(str.split, trips)),
        "stop_times": table(
            "trip_id stop_sequence stop_id arrival_time departure_time", *calls
        ),
        "stops": table("stop_id parent_station platform_code", *stops),
        "calendar_dates": SERVICE_DATES,
    }
    return write_raw(
        folder, **{n: base.get(n, []) + tables.get(n, []) for n in base | tables}
    )


def test_peak_window_spans_midnight_and_is_end_exclusive(spark, tmp_path):
    trips = {
        "1 tue R": "A 23:30:00, B 08:00:00, C 25:00:00",
        "2 tue R": "A 24:10:00, B 09:00:00, C 25:00:00",
        "3 wed R": "A 00:29:59",
        "4 wed R": "A 01:10:00",
    }
    assert_same_rows(
        capacity.platform_peak_window(spark, build_feed(tmp_path, trips)),
        [
            ("A", 3, TUESDAY, 84_600),
            ("B", 1, TUESDAY, 28_800),
            ("C", 2, WEDNESDAY, 3_600),
        ],
    )


def test_platform_conflicts_span_service_days_and_exclude_adjacent_intervals(
    spark, tmp_path
):
    trips = {
        "1 tue R": "X/1 08:00:00 08:02:00, X/2 09:00:00 09:02:00, Y 10:00:00, X/3 24:00:30",
        "2 tue R": "X/1 08:03:00 08:05:00, X/2 09:02:59 09:05:00, Y 10:00:00",
        "3 tue R": "X/2 09:04:00",
        "4 wed R": "X/3 00:01:00, X/2 09:04:00",
    }
    assert_same_rows(
        capacity.platform_conflicts(spark, build_feed(tmp_path, trips)),
        [("X/2", 4, 2, 2), ("X/3", 2, 1, 2)],
    )


def test_peak_vehicles_excludes_run_ending_at_midnight_from_next_day(spark, tmp_path):
    trips = {
        "1 tue R": "A 22:00:00, B 23:00:00",
        "2 tue R": "A 23:00:00, B 24:00:00",
        "3 tue R": "A 23:59:59, B 24:00:01",
        "4 wed R": "A 00:00:01, B 24:00:00",
        "5 wed R": "A 12:00:00, B 12:00:00",
    }
    feed = build_feed(
        tmp_path, trips, routes=table("route_id agency_id", ("R", "rail"))
    )
    assert_same_rows(
        capacity.peak_vehicles(spark, feed),
        [("rail", TUESDAY, 3, 2, 86_399), ("rail", WEDNESDAY, 2, 1, 0)],
    )


def test_interchange_requires_different_route_and_wait_of_5_to_60_minutes(
    spark, tmp_path
):
    trips = {
        "in tue R": "O 07:00:00, A/1 08:00:00, B 08:00:00, C 08:00:00, D 08:00:00",
        "out tue Q": "A/2 08:04:59, A/2 08:05:00, B 09:00:00, C 09:00:01, Z 10:00:00",
        "same tue R": "D 08:10:00, Z 12:00:00",
        "tomorrow wed Q": "D 08:10:00, Z 12:00:00",
    }
    assert_same_rows(
        timetable.interchange_waits(spark, build_feed(tmp_path, trips)),
        [
            ("A", 2, 1, 300.0),
            ("B", 2, 1, 3_600.0),
            ("C", 2, 0, None),
            ("D", 1, 0, None),
            ("Z", 3, 0, None),
        ],
    )


def test_headways_span_midnight_but_not_service_days(spark, tmp_path):
    trips = {
        "1 both R": "A/1 23:00:00, B 23:30:00",
        "2 tue R": "A/2 23:00:00, B 23:40:00",
        "3 both R": "A/1 24:30:00, B 25:00:00",
        "4 wed Q": "A/1 23:10:00, B 23:50:00",
    }
    assert_same_rows(
        timetable.route_headways(spark, build_feed(tmp_path, trips)),
        [("R", None, "A", 3, 0, 3_600.0, 5_400)],
    )


def test_transfer_with_zero_slack_is_feasible(spark, tmp_path):
    trips = {
        "in both R": "A 23:00:00, A 23:58:00",
        "exact tue R": "B 24:03:00, B 25:00:00",
        "tight both R": "B 24:02:59",
        "untimed both R": "B soon",
        "other wed R": "B 24:03:00",
    }
    transfers = table(
        "from_stop_id to_stop_id from_trip_id to_trip_id min_transfer_time transfer_type",
        ("A", "B", "in", "exact", 300, 2),
        ("A", "B", "in", "tight", 300, None),
        ("A", "B", "in", "untimed", 300, 2),
        ("B", "B", "exact", "other", None, 1),
        ("A", "A", "in", "exact", 0, 0),
        ("A", "B", "in", "other", 0, 3),
    )
    assert_same_rows(
        timetable.transfer_feasibility(
            spark, build_feed(tmp_path, trips, transfers=transfers)
        ),
        [
            (1, "in", "exact", 0, 1, "ok"),
            (2, "in", "tight", -1, 2, "too_tight"),
            (3, "in", "untimed", None, 2, "untimed"),
            (4, "exact", "other", -3_420, 0, "no_shared_day"),
            (5, "in", "exact", None, 1, "no_call"),
        ],
    )


def test_earliest_arrivals_respect_start_time_and_min_transfer_time(spark, tmp_path):
    trips = {
        "gone tue R": "S100/1 06:59:59, A 07:10:00",
        "first tue R": "S100/2 07:00:00, A 07:30:00",
        "missed tue R": "A 07:34:59, B 08:00:00, D 09:00:00",
        "caught tue R": "A 07:35:00, B 24:30:00, S100/1 25:00:00",
        "tomorrow wed R": "A 08:00:00, C 09:00:00",
    }
    assert_same_rows(
        network.earliest_arrivals(spark, build_feed(tmp_path, trips)),
        [("A", 27_000), ("B", 88_200)],
    )


def test_briefing_includes_all_five_reports(spark, tmp_path):
    departures = [
        "11:59:59",
        "11:00:00",
        "12:00:00",
        "35:00:00",
        "24:00:00",
        "12:30:00",
    ]
    feed = write_raw(
        tmp_path,
        routes=table("route_id route_long_name", ("R", "Coast")),
        calendar=[{"service_id": "S"}, {"service_id": "idle"}],
        trips=table(
            "trip_id route_id service_id trip_headsign bikes_allowed",
            *((f"T{n}", "R", "S", "Port", 1 if n else 2) for n in range(6)),
        ),
        stops=table(
            "stop_id stop_name parent_station platform_code",
            ("S", "QUENMARTH-CENTRAL", None, None),
            ("S0", None, "S", "10"),
            ("S1", None, "S", "2"),
        ),
        stop_times=table(
            "trip_id stop_sequence stop_id departure_time",
            *((f"T{n}", 1, f"S{n % 2}", time) for n, time in enumerate(departures)),
        ),
    )
    assert_same_rows(
        publishing.publish_briefing(spark, feed),
        [
            ("peak_hours", 1, "11", 3, None),
            ("peak_hours", 2, "12", 2, None),
            ("peak_hours", 3, "0", 1, None),
            ("busiest_platforms", 1, "10", 3, None),
            ("busiest_platforms", 2, "2", 3, None),
            ("morning_destinations", 1, "Port", 2, None),
            ("service_frequency", 1, "High Frequency", 1, 50.0),
            ("service_frequency", 2, "Low Frequency/Special", 1, 50.0),
            ("amenity_coverage", 1, "Coast", 6, 83.33),
        ],
    )


def test_revision_impact_reports_cancelled_added_and_altered_runs(spark, tmp_path):
    feed = build_feed(
        tmp_path,
        dict.fromkeys(
            ["retimed both R", "respelled tue R", "moved tue R"], "A 08:00:00"
        ),
        trips=table("delivery_no trip_id service_id", (2, "moved", "wed")),
        stop_times=table(
            "delivery_no trip_id stop_sequence stop_id arrival_time departure_time",
            (3, "retimed", 0, "A", "08:00:00", "08:00:01"),
            (3, "retimed", 0, "A", "08:00:00", "08:00:00"),
            (2, "respelled", 0, "A", "8:00:00", "8:00:00"),
            (3, "moved", 0, "A", "08:00:00", "08:00:00"),
            (3, "", 0, "A", None, None),
        ),
        calendar_dates=table(
            "delivery_no service_id date exception_type",
            (2, "both", "20240117", 2),
            (2, "both", "20240118", 1),
        ),
    )
    assert_same_rows(
        quality.timetable_revision_impact(spark, feed),
        [
            ("retimed", TUESDAY, "R", "altered", 1),
            ("retimed", WEDNESDAY, "R", "cancelled", 1),
            ("retimed", THURSDAY, "R", "altered", 1),
            ("moved", TUESDAY, None, "cancelled", 0),
            ("moved", WEDNESDAY, None, "added", 0),
        ],
    )
    changes_df = quality.delivery_changes(spark, feed).filter(
        "table_name = 'stop_times'"
    )
    assert_same_rows(
        changes_df.drop("table_name"),
        [(1, 3, 0, 0, 3, 0, 0), (2, 1, 0, 0, 0, 1, 0), (3, 4, 1, 1, 0, 1, 1)],
    )
