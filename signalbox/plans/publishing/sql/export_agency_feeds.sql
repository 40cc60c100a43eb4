WITH own_routes AS (
    SELECT agency_id, route_id FROM clean_agency JOIN clean_routes USING (agency_id)
),
own_trips AS (
    SELECT agency_id, trip_id, service_id FROM own_routes JOIN clean_trips USING (route_id)
),
own_services AS (
    SELECT DISTINCT agency_id, service_id FROM own_trips
),
own_calls AS (
    SELECT agency_id, stop_id, station_id FROM own_trips JOIN calls USING (trip_id)
),
own_stops AS (
    FROM (SELECT DISTINCT agency_id, unnest([stop_id, station_id]) AS stop_id FROM own_calls)
    SEMI JOIN places USING (stop_id)
),
exported(agency_id, table_name) AS (
    SELECT agency_id, 'agency' FROM clean_agency
    UNION ALL SELECT agency_id, 'routes' FROM own_routes
    UNION ALL SELECT agency_id, 'trips' FROM own_trips
    UNION ALL SELECT agency_id, 'stop_times' FROM own_calls
    UNION ALL SELECT agency_id, 'stops' FROM own_stops
    UNION ALL SELECT agency_id, 'calendar' FROM own_services JOIN clean_calendar USING (service_id)
    UNION ALL
    SELECT agency_id, 'calendar_dates'
    FROM own_services JOIN clean_calendar_dates USING (service_id)
    UNION ALL
    SELECT a.agency_id, 'transfers'
    FROM clean_transfers
    JOIN own_stops a ON a.stop_id = from_stop_id
    JOIN own_stops b ON b.stop_id = to_stop_id AND b.agency_id = a.agency_id
    LEFT JOIN own_trips t ON t.trip_id = from_trip_id AND t.agency_id = a.agency_id
    LEFT JOIN own_trips u ON u.trip_id = to_trip_id AND u.agency_id = a.agency_id
    WHERE [from_trip_id, to_trip_id] IS NOT DISTINCT FROM [t.trip_id, u.trip_id]
),
expected AS (
    SELECT
        agency_id,
        unnest([
            'agency', 'routes', 'calendar', 'calendar_dates', 'trips', 'stops', 'stop_times',
            'transfers'
        ]) AS table_name
    FROM clean_agency
    WHERE agency_id IS NOT NULL
)
SELECT agency_id, table_name, count(exported.table_name) AS row_count
FROM expected LEFT JOIN exported USING (agency_id, table_name)
GROUP BY ALL
