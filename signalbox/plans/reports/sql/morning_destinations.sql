SELECT trip_headsign, count(*) AS trip_count
FROM calls JOIN clean_trips USING (trip_id)
WHERE place = 1 AND departure_time < '12:00:00' AND trip_headsign IS NOT NULL
GROUP BY ALL
ORDER BY trip_count DESC, trip_headsign
LIMIT 3
