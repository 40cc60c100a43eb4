WITH windows AS (
    SELECT
        stop_id,
        count(*) OVER (
            PARTITION BY stop_id ORDER BY midnight + departure
            RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
        ) AS peak_departures,
        service_date + (departure // 86400)::INTEGER AS window_date,
        departure % 86400 AS window_start_seconds
    FROM dated_calls
    WHERE stop_id IS NOT NULL AND departure IS NOT NULL
)
SELECT DISTINCT ON (stop_id) *
FROM windows
ORDER BY stop_id, peak_departures DESC, window_date, window_start_seconds
