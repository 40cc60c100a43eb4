SELECT
    trip_id,
    stop_sequence,
    from_stop_id,
    to_stop_id,
    run_seconds,
    2 * 6371000 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) AS distance_m,
    distance_m / run_seconds * 3.6 AS speed_kmh
FROM legs
JOIN places a ON a.stop_id = from_stop_id
JOIN places b ON b.stop_id = to_stop_id
WHERE run_seconds > 0 AND a.located AND b.located AND speed_kmh > 250
