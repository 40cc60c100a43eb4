SELECT
    trip_id,
    route_id,
    coalesce(call_count, 0) AS call_count,
    origin_stop_id,
    final_stop_id,
    start_seconds,
    end_seconds,
    end_seconds - start_seconds AS duration_seconds,
    distance_km,
    (SELECT count(*) FROM runs WHERE runs.trip_id = t.trip_id) AS service_days
FROM clean_trips t LEFT JOIN trip_ends USING (trip_id)
WHERE trip_id IS NOT NULL
