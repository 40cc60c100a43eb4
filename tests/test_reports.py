"""Test the main reports on small inputs with hand-computed expected results."""

from signalbox.plans import calendars, reports
from signalbox.plans.reports.frequency import HIGH, LOW, MEDIUM
from signalbox.schema import WEEKDAYS
from tests.support.compare import collect_rows
from tests.support.feeds import table, write_raw

SIX_TRIP_AMENITY_CODES = [(1, 2), (2, 2), (0, 2), (None, 1), (None, None), (0, 0)]


def write_services_with_trips(folder, *trip_counts):
    trips = [
        {"trip_id": f"{c}-{n}", "service_id": str(c)}
        for c in trip_counts
        for n in range(c)
    ]
    calendar = [{"service_id": str(count)} for count in trip_counts]
    return write_raw(
        folder, calendar=calendar, trips=[*trips, {"trip_id": "X", "service_id": "?"}]
    )


def make_route_trips(route_id, amenity_codes):
    rows = (
        (f"{route_id}-{n}", route_id, *pair) for n, pair in enumerate(amenity_codes)
    )
    return table("trip_id route_id wheelchair_accessible bikes_allowed", *rows)


def test_peak_hours_wraps_past_midnight_and_ignores_invalid_times(spark, tmp_path):
    times = ["01:00:00", "25:10:00", "7:05:00", "24:00:00", "xx", None, ""]
    calls = [
        {"trip_id": "T", "stop_sequence": n, "departure_time": t}
        for n, t in enumerate(times)
    ]
    feed = write_raw(tmp_path, stop_times=calls)
    assert collect_rows(reports.peak_hours(spark, feed)) == [(0, 2), (1, 2), (7, 1)]


def test_busiest_platforms_filters_by_parent_station_name(spark, tmp_path):
    stops = table(
        "stop_id stop_name parent_station platform_code",
        ("A", "Port-Central", None, None),
        ("B", "Old HAVEN-CENTRAAL", None, None),
        ("C", "Elsewhere", None, None),
        ("A1", None, "A", "1"),
        ("A2", None, "A", "2"),
        ("A3", None, "A", None),
        ("B1", None, "B", "1"),
        ("C1", None, "C", "1"),
        ("lone", "Port-Central", None, "9"),
    )
    calls = [
        {"trip_id": "T", "stop_sequence": n, **stop} for n, stop in enumerate(stops)
    ]
    feed = write_raw(tmp_path, stops=stops, stop_times=calls)
    result_df = reports.busiest_platforms(
        spark, feed, station_names=["Port-Central", "Haven-Centraal"]
    )
    assert collect_rows(result_df) == [("1", 2), ("2", 1)]


def test_morning_destinations_compares_origin_time_as_string(spark, tmp_path):
    calls = table(
        "trip_id stop_sequence departure_time",
        ("X1", 1, "11:59:59"),
        ("X2", 1, "12:00:00"),
        ("X3", 1, "7:05:00"),
        ("X4", 1, "24:30:00"),
        ("X5", 1, None),
        ("X5", 2, "08:00:00"),
        ("Y1", 10, "12:30:00"),
        ("Y1", 9, "11:30:00"),
    )
    trips = [
        {"trip_id": call["trip_id"], "trip_headsign": call["trip_id"][0]}
        for call in calls
    ]
    feed = write_raw(tmp_path, stop_times=calls, trips=trips)
    assert collect_rows(reports.morning_destinations(spark, feed)) == [
        ("X", 1),
        ("Y", 1),
    ]


def test_service_with_exactly_five_trips_is_low_frequency(spark, tmp_path):
    result_df = reports.service_frequency(
        spark, write_services_with_trips(tmp_path, 0, 1, 2, 4, 5, 6)
    )
    assert collect_rows(result_df) == [
        (LOW, 3, 50.0),
        (MEDIUM, 2, 33.33),
        (HIGH, 1, 16.67),
    ]


def test_wide_bands_include_both_bounds_in_medium(spark, tmp_path):
    result_df = reports.service_frequency_wide_bands(
        spark, write_services_with_trips(tmp_path, 9, 10, 50, 51)
    )
    assert collect_rows(result_df) == [
        (MEDIUM, 2, 50.0),
        (HIGH, 1, 25.0),
        (LOW, 1, 25.0),
    ]


def test_amenity_coverage_sums_raw_codes_and_skips_buses_and_small_routes(
    spark, tmp_path
):
    routes = table(
        "route_id route_short_name route_long_name",
        ("plain", None, ""),
        ("twin", None, None),
        ("bus", "Bus 1", None),
        ("train", None, "Omnibus"),
        ("small", None, None),
    )
    trips = [
        trip
        for route in routes[:4]
        for trip in make_route_trips(route["route_id"], SIX_TRIP_AMENITY_CODES)
    ]
    feed = write_raw(
        tmp_path,
        routes=routes,
        trips=trips + make_route_trips("small", SIX_TRIP_AMENITY_CODES[1:]),
    )
    default_names = ("(no_short_name)", "(no_long_name)")

    coverage = collect_rows(reports.amenity_coverage(spark, feed))
    assert coverage == [(*default_names, 6, 50.0, 116.67, 33.33)] * 2
    assert collect_rows(reports.lowest_amenity_routes(spark, feed, k=2)) == [
        ("small", *default_names, 5, 1, 0.2, 20.0),
        ("bus", "Bus 1", default_names[1], 6, 2, 2 / 6, 33.33),
    ]


def test_weekly_frequency_counts_active_service_days(spark, tmp_path):
    week = {"start_date": "20240101", "end_date": "20240107"}
    calendar = [
        {"service_id": "work", **dict.fromkeys(WEEKDAYS[:5], 1), **week},
        {"service_id": "weekend", **dict.fromkeys(WEEKDAYS[5:], 1), **week},
        {
            "service_id": "reversed",
            "monday": 1,
            "start_date": "20240131",
            "end_date": "20240101",
        },
    ]
    exceptions = table(
        "service_id date exception_type",
        ("work", "20240103", 2),
        ("work", "20240106", 1),
        ("once", "20240601", 1),
    )
    feed = write_raw(tmp_path, calendar=calendar, calendar_dates=exceptions)

    dates_df = calendars.service_dates(spark, feed).filter("service_id = 'work'")
    assert sorted(row.service_date.day for row in dates_df.collect()) == [1, 2, 4, 5, 6]
    categories = collect_rows(reports.weekly_frequency(spark, feed))
    assert categories == [(HIGH, 1, 33.33), (LOW, 1, 33.33), (MEDIUM, 1, 33.33)]
