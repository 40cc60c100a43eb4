WITH unused(kind, record_id) AS (
    SELECT 'agency', agency_id FROM clean_agency ANTI JOIN clean_routes USING (agency_id)
    UNION ALL SELECT 'route', route_id FROM clean_routes ANTI JOIN clean_trips USING (route_id)
    UNION ALL
    SELECT 'service', service_id FROM clean_calendar ANTI JOIN clean_trips USING (service_id)
    UNION ALL SELECT 'trip', trip_id FROM clean_trips ANTI JOIN clean_stop_times USING (trip_id)
    UNION ALL
    SELECT 'stop', stop_id FROM clean_stops ANTI JOIN clean_stop_times USING (stop_id)
    WHERE coalesce(location_type, 0) = 0
    UNION ALL
    SELECT 'station', s.stop_id
    FROM clean_stops s ANTI JOIN clean_stops child ON child.parent_station = s.stop_id
    WHERE s.location_type = 1
)
FROM unused WHERE record_id IS NOT NULL
