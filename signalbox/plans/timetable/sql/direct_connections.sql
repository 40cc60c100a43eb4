SELECT
    a.station_id AS from_station_id,
    b.station_id AS to_station_id,
    count(DISTINCT a.trip_id) AS trip_count,
    min(b.arrival - a.departure) FILTER (b.arrival >= a.departure) AS fastest_seconds
FROM calls a JOIN calls b ON b.trip_id = a.trip_id AND b.place > a.place
WHERE a.can_board AND b.can_alight AND a.station_id <> b.station_id
GROUP BY ALL
