SELECT
    s.stop_id AS station_id,
    p.platform_code,
    s.stop_name AS station_name,
    row_number() OVER (station ORDER BY count(*) DESC, p.platform_code) AS platform_rank,
    count(*) AS call_count,
    ((20000 * count(*) // sum(count(*)) OVER station + 1) // 2) / 100 AS share_pct
FROM clean_stop_times c
JOIN places p ON p.stop_id = c.stop_id
JOIN places s ON s.stop_id = p.parent_station
WHERE p.platform_code IS NOT NULL
GROUP BY s.stop_id, p.platform_code, s.stop_name
WINDOW station AS (PARTITION BY s.stop_id)
QUALIFY platform_rank <= 3
