SELECT
    agency_id,
    route_type,
    count(DISTINCT route_id) AS route_count,
    count(DISTINCT trip_id) AS trip_count,
    count(DISTINCT stop_id) AS stop_count,
    count(*) AS call_count
FROM calls JOIN clean_trips USING (trip_id) JOIN clean_routes USING (route_id)
WHERE station_id IS NOT NULL
GROUP BY ALL
