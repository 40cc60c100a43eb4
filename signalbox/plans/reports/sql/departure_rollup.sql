WITH departures AS (
    SELECT trip_id, agency_id, route_type, departure // 3600 % 24 AS hour_of_day
    FROM calls JOIN clean_trips USING (trip_id) JOIN clean_routes USING (route_id)
    WHERE departure IS NOT NULL
)
SELECT
    (3 - bit_count(grouping(agency_id, route_type, hour_of_day)))::BIGINT AS detail_level,
    agency_id,
    route_type,
    hour_of_day,
    count(*) AS departure_count,
    count(DISTINCT trip_id) AS trip_count,
    ((20000 * count(*) // (SELECT count(*) FROM departures) + 1) // 2) / 100 AS share_pct
FROM departures
GROUP BY ROLLUP (agency_id, route_type, hour_of_day)
HAVING count(*) > 0
