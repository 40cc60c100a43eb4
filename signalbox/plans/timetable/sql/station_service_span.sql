SELECT
    station_id,
    isodow(service_date) AS weekday_no,
    min(departure) AS first_seconds,
    max(departure) AS last_seconds,
    count(*) AS departure_count
FROM dated_calls
WHERE station_id IS NOT NULL AND departure IS NOT NULL AND can_board AND NOT is_last
GROUP BY ALL
