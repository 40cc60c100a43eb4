SELECT
    route_id,
    CASE
        WHEN trip_headsign IS NULL THEN 'unknown; no headsign'
        WHEN stop_name IS NULL THEN 'unknown; no terminus'
        WHEN trip_headsign = stop_name THEN 'same'
        ELSE 'different'
    END AS outcome,
    count(*) AS trip_count
FROM clean_trips
LEFT JOIN trip_ends USING (trip_id)
LEFT JOIN places ON stop_id = final_stop_id
WHERE trip_id IS NOT NULL
GROUP BY ALL
