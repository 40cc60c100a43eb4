WITH headways AS (
    SELECT
        route_id,
        direction_id,
        station_id,
        departure - lag(departure) OVER (
            PARTITION BY route_id, direction_id, station_id, service_date ORDER BY departure
        ) AS seconds
    FROM dated_calls
    WHERE route_id NOTNULL AND station_id NOTNULL AND departure NOTNULL AND NOT is_last
)
SELECT
    route_id,
    direction_id,
    station_id,
    count(*) AS headway_count,
    min(seconds) AS min_seconds,
    avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds
FROM headways
WHERE seconds IS NOT NULL
GROUP BY ALL
