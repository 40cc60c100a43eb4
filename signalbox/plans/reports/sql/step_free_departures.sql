WITH departures AS (
    SELECT
        c.station_id,
        t.wheelchair_accessible = 1 AS vehicle,
        p.wheelchair_boarding = '1'
            OR (coalesce(p.wheelchair_boarding, '0') = '0' AND s.wheelchair_boarding = '1') AS stop
    FROM calls c
    JOIN clean_trips t ON t.trip_id = c.trip_id
    JOIN places p ON p.stop_id = c.stop_id
    LEFT JOIN places s ON s.stop_id = p.parent_station
    WHERE c.can_board AND NOT c.is_last
)
SELECT
    station_id,
    count(*) AS departure_count,
    count(*) FILTER (vehicle) AS vehicle_ok,
    count(*) FILTER (stop) AS stop_ok,
    count(*) FILTER (vehicle AND stop) AS both_ok,
    ((20000 * both_ok // departure_count + 1) // 2) / 100 AS both_pct
FROM departures
GROUP BY station_id
