SELECT
    from_station_id,
    to_station_id,
    count(*) AS leg_count,
    count(seconds) AS timed_legs,
    min(seconds) AS min_seconds,
    median(seconds)::DOUBLE AS median_seconds,
    max(seconds) AS max_seconds
FROM (SELECT *, CASE WHEN run_seconds >= 0 THEN run_seconds END AS seconds FROM legs)
WHERE from_station_id <> to_station_id
GROUP BY ALL
