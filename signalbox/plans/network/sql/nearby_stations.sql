WITH stations AS (
    FROM places WHERE parent_station IS NULL AND located
),
linked AS (
    SELECT list_sort([a.station_id, b.station_id])
    FROM clean_transfers
    JOIN places a ON a.stop_id = from_stop_id
    JOIN places b ON b.stop_id = to_stop_id
)
SELECT
    a.stop_id AS station_a,
    b.stop_id AS station_b,
    2 * 6371000 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) AS distance_m,
    [a.stop_id, b.stop_id] IN (FROM linked) AS has_transfer
FROM stations a JOIN stations b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
WHERE a.stop_id < b.stop_id AND distance_m <= 400
