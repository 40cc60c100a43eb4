WITH sequences AS (
    SELECT route_id, direction_id, trip_id, list(station_id ORDER BY place) AS station_ids
    FROM calls JOIN clean_trips USING (trip_id)
    WHERE route_id IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    route_id,
    direction_id,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY count(*) DESC, min(trip_id))
        AS pattern_rank,
    station_ids,
    count(*) AS trip_count,
    min(trip_id) AS first_trip_id
FROM sequences
GROUP BY route_id, direction_id, station_ids
