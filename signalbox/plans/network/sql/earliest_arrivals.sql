WITH RECURSIVE rides AS MATERIALIZED (
    SELECT a.station_id AS source, a.departure, b.station_id AS target, b.arrival
    FROM dated_calls a JOIN calls b ON b.trip_id = a.trip_id AND b.place > a.place
    WHERE a.service_date = DATE '2024-01-16'
        AND a.can_board AND b.can_alight AND b.arrival >= a.departure AND b.station_id IS NOT NULL
),
best(station_id, ready) USING KEY (station_id) AS (
    SELECT 'S100', 7 * 3600::BIGINT
    UNION ALL
    SELECT target, min(arrival + 300)
    FROM best changed
    JOIN rides ON source = changed.station_id AND departure >= changed.ready
    LEFT JOIN recurring.best known ON known.station_id = target
    WHERE coalesce(arrival + 300 < known.ready, true)
    GROUP BY target
)
SELECT station_id, ready - 300 AS arrival_seconds FROM best WHERE station_id <> 'S100'
