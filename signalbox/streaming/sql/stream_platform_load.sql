SELECT c.station_id, p.platform_code, departure // 3600 % 24 AS hour_of_day, count(*) AS call_count
FROM calls c
JOIN places p ON p.stop_id = c.stop_id
JOIN places s ON s.stop_id = p.parent_station
WHERE departure IS NOT NULL AND p.platform_code IS NOT NULL
GROUP BY ALL
