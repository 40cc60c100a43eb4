WITH answers AS (
    SELECT
        agency_id,
        route_id,
        unnest(['wheelchair_accessible', 'bikes_allowed']) AS amenity,
        unnest([coalesce(wheelchair_accessible, 0), coalesce(bikes_allowed, 0)]) AS code
    FROM clean_trips JOIN clean_routes USING (route_id)
    WHERE trip_id IS NOT NULL
)
SELECT
    agency_id,
    amenity,
    count(*) AS total_trips,
    count(*) FILTER (code = 1) AS yes_trips,
    count(*) FILTER (code = 2) AS no_trips,
    count(*) FILTER (code = 0) AS unknown_trips,
    count(*) FILTER (code NOT IN (0, 1, 2)) AS invalid_trips,
    count(DISTINCT route_id) - count(DISTINCT route_id) FILTER (code IN (1, 2)) AS silent_routes,
    total_trips IN (yes_trips, no_trips, unknown_trips, invalid_trips) AS is_uniform
FROM answers
GROUP BY agency_id, amenity
