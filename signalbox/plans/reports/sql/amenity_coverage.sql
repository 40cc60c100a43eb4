WITH sums AS (
    SELECT
        route_id,
        count(trip_id) AS total_trips,
        coalesce(sum(wheelchair_accessible), 0) AS wheelchair_accessible_pct,
        coalesce(sum(bikes_allowed), 0) AS bikes_allowed_pct,
        count(*) FILTER (1 IN (wheelchair_accessible, bikes_allowed)) AS either_amenity_pct
    FROM clean_trips
    GROUP BY ALL
)
SELECT
    coalesce(r.route_short_name, '(no_short_name)') AS route_short_name,
    coalesce(r.route_long_name, '(no_long_name)') AS route_long_name,
    total_trips,
    sign(COLUMNS('_pct')) * ((20000 * abs(COLUMNS('_pct')) // total_trips + 1) // 2) / 100
FROM sums JOIN clean_routes r USING (route_id)
WHERE total_trips > 5
    AND NOT regexp_matches(concat(r.route_short_name, ' ', r.route_long_name), '[Bb][Uu][Ss]')
ORDER BY total_trips DESC, route_id
LIMIT 15
