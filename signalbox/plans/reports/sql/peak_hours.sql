SELECT
    coalesce(try_cast(regexp_extract(left(departure_time, 2), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0)
        % 24 AS hour_of_day,
    count(*) AS departure_count
FROM clean_stop_times
WHERE departure_time IS NOT NULL
GROUP BY ALL
ORDER BY departure_count DESC, hour_of_day
