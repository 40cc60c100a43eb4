-- A row's fate is the worst of its foreign keys': 0 kept, 1 removed with a parent, 2 orphaned.
WITH route_fates AS (
    SELECT r.route_id, if(r.agency_id IS DISTINCT FROM a.agency_id, 2, 0) AS fate
    FROM clean_routes r LEFT JOIN clean_agency a ON a.agency_id = r.agency_id
),
trip_fates AS (
    SELECT
        t.trip_id,
        greatest(
            if([t.route_id, t.service_id] IS DISTINCT FROM [r.route_id, c.service_id], 2, 0),
            sign(r.fate)
        ) AS fate
    FROM clean_trips t
    LEFT JOIN route_fates r ON r.route_id = t.route_id
    LEFT JOIN clean_calendar c ON c.service_id = t.service_id
),
fates(table_name, fate) AS (
    SELECT 'agency', 0 FROM clean_agency
    UNION ALL SELECT 'calendar', 0 FROM clean_calendar
    UNION ALL SELECT 'stops', 0 FROM clean_stops
    UNION ALL SELECT 'routes', fate FROM route_fates
    UNION ALL SELECT 'trips', fate FROM trip_fates
    UNION ALL
    SELECT 'calendar_dates', if(c.service_id IS NULL, 2, 0)
    FROM clean_calendar_dates d LEFT JOIN clean_calendar c ON c.service_id = d.service_id
    UNION ALL
    SELECT
        'stop_times',
        greatest(
            if([c.trip_id, c.stop_id] IS DISTINCT FROM [t.trip_id, s.stop_id], 2, 0), sign(t.fate)
        )
    FROM clean_stop_times c
    LEFT JOIN trip_fates t ON t.trip_id = c.trip_id
    LEFT JOIN clean_stops s ON s.stop_id = c.stop_id
    UNION ALL
    SELECT
        'transfers',
        greatest(
            if(
                [from_stop_id, to_stop_id, from_trip_id, to_trip_id]
                    IS DISTINCT FROM [a.stop_id, b.stop_id, t.trip_id, u.trip_id],
                2,
                0
            ),
            sign(t.fate),
            sign(u.fate)
        )
    FROM clean_transfers
    LEFT JOIN clean_stops a ON a.stop_id = from_stop_id
    LEFT JOIN clean_stops b ON b.stop_id = to_stop_id
    LEFT JOIN trip_fates t ON t.trip_id = from_trip_id
    LEFT JOIN trip_fates u ON u.trip_id = to_trip_id
)
SELECT
    table_name,
    count(fate) AS clean_rows,
    count(*) FILTER (fate = 2) AS orphan_rows,
    count(*) FILTER (fate = 1) AS cascaded_rows,
    count(*) FILTER (fate = 0) AS kept_rows
FROM feed_tables LEFT JOIN fates USING (table_name)
WHERE table_name NOT IN ('feed_info', 'translations')
GROUP BY ALL
