WITH per_date AS (
    SELECT
        service_date + (departure // 86400)::INTEGER AS day,
        departure // 3600 % 24 AS hour_of_day,
        count(*) AS departures
    FROM dated_calls
    WHERE departure IS NOT NULL AND can_board AND NOT is_last
    GROUP BY ALL
)
SELECT
    isodow(day) AS weekday_no,
    hour_of_day,
    sum(departures)::BIGINT AS departure_count,
    count(*) AS active_dates,
    max(departures) AS peak_date_departures
FROM per_date
GROUP BY ALL
