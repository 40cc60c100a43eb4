WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_station_id AS source, to_station_id AS target, min(run_seconds) AS seconds
    FROM legs
    WHERE from_station_id <> to_station_id AND run_seconds >= 0
    GROUP BY ALL
),
best(station_id, ride_seconds) USING KEY (station_id) AS (
    SELECT DISTINCT station_id, 0::BIGINT FROM calls WHERE station_id = 'S100'
    UNION ALL
    SELECT target, min(changed.ride_seconds + seconds)
    FROM best changed
    JOIN links ON source = changed.station_id
    LEFT JOIN recurring.best known ON known.station_id = target
    WHERE coalesce(changed.ride_seconds + seconds < known.ride_seconds, true)
    GROUP BY target
)
FROM best
