SELECT
    trip_id,
    if(min(t.delivery_no) IS NULL, 'missing', 'late') AS status,
    count(DISTINCT stop_sequence) AS call_count,
    min(c.delivery_no) AS first_call_delivery,
    min(t.delivery_no) AS trip_delivery
FROM valid_stop_times c LEFT JOIN raw_trips t USING (trip_id)
GROUP BY trip_id
HAVING trip_delivery IS NULL OR trip_delivery > first_call_delivery
