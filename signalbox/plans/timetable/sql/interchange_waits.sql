WITH waits AS (
    SELECT a.station_id, min(d.departure - a.arrival) AS seconds
    FROM (FROM dated_calls WHERE place > 1 AND route_id NOTNULL AND arrival NOTNULL) a
    LEFT JOIN (FROM dated_calls WHERE NOT is_last) d
        ON d.station_id = a.station_id
        AND d.service_date = a.service_date
        AND d.route_id <> a.route_id
        AND d.departure BETWEEN a.arrival + 300 AND a.arrival + 3600
    WHERE a.station_id IS NOT NULL
    GROUP BY a.station_id, a.row_id, a.service_date
)
SELECT
    station_id,
    count(*) AS arrival_count,
    count(seconds) AS connected_count,
    avg(seconds) AS mean_wait_seconds
FROM waits
GROUP BY ALL
