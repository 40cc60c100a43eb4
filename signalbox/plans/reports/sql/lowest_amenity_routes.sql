SELECT
    route_id,
    coalesce(any_value(route_short_name), '(no_short_name)') AS route_short_name,
    coalesce(any_value(route_long_name), '(no_long_name)') AS route_long_name,
    count(*) AS total_trips,
    count(*) FILTER (1 IN (wheelchair_accessible, bikes_allowed)) AS guaranteed_trips,
    guaranteed_trips / total_trips AS ratio,
    ((20000 * guaranteed_trips // total_trips + 1) // 2) / 100 AS pct
FROM clean_trips JOIN clean_routes USING (route_id)
WHERE trip_id IS NOT NULL
GROUP BY route_id
ORDER BY ratio, route_id
LIMIT 15
