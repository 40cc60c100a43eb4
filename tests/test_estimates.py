"""Tests that sketch-based estimates stay within their documented error bounds."""

from signalbox.plans import estimates
from tests.support.compare import query_duckdb, collect_rows
from tests.support.feeds import write_raw


def test_approx_station_trips_are_within_error_bound(spark, folder):
    counts_sql = """
        SELECT station_id, count(DISTINCT trip_id) FROM raw_stop_times JOIN places USING (stop_id)
        WHERE trip_id IS NOT NULL GROUP BY ALL
    """
    exact = dict(query_duckdb(folder, counts_sql))
    approx = dict(collect_rows(estimates.approx_station_trips(spark, folder)))
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[station] - count) <= max(2, 0.05 * count)
        for station, count in exact.items()
    )


def test_new_delivery_merges_into_stored_sketches(spark, tmp_path):
    store, results = str(tmp_path / "store"), []
    for delivery_no, trip_ids in enumerate(
        [["T1", "T2", "T2", "", None], ["T2", "T3"]]
    ):
        calls = [
            {"delivery_no": delivery_no, "trip_id": trip_id, "stop_id": "A"}
            for trip_id in trip_ids
        ]
        feed = write_raw(
            tmp_path / str(delivery_no), stop_times=calls, stops=[{"stop_id": "A"}]
        )
        results += collect_rows(
            estimates.approx_station_trips(spark, feed, store=store)
        )
    assert results == [("A", 2), ("A", 3)]


def test_run_time_quantiles_are_within_rank_error_bound(spark, folder):
    run_times_sql = """
        SELECT agency_id, route_type, list(run_seconds ORDER BY run_seconds)
        FROM legs JOIN clean_trips USING (trip_id) JOIN clean_routes USING (route_id)
        WHERE run_seconds >= 0 GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in query_duckdb(folder, run_times_sql)}
    approx = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_run_time_quantiles(spark, folder))
    }
    assert approx.keys() == exact.keys()
    for group, (count, *quantiles) in approx.items():
        assert count == len(exact[group])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = (
                rank for rank, seconds in enumerate(exact[group], 1) if seconds == value
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_finds_busiest_segments_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    segments = [('a"', "b,")] * 3_000 + [("c", "c")] * 1_000 + [("d", "e")] * 790
    segments += [(f"x{n}", "y") for n in range(5_210)] + [("z", None)] * 2_000
    calls = [
        {"trip_id": f"T{trip}", "stop_sequence": sequence, "stop_id": stop_id}
        for trip, segment in enumerate(segments)
        for sequence, stop_id in enumerate(segment)
    ]
    feed = write_raw(tmp_path, stop_times=calls)
    approx = {
        row[:2]: row[2]
        for row in collect_rows(
            estimates.approx_busiest_segments(spark, feed, min_share=0.1)
        )
    }
    assert approx.keys() == {('a"', "b,"), ("c", "c")}
    assert all(
        abs(count - segments.count(segment)) <= 100 for segment, count in approx.items()
    )
