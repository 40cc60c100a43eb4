SELECT trip_id, stop_sequence, 'malformed_time' AS issue
FROM calls
WHERE (arrival_time NOTNULL AND arrival ISNULL) OR (departure_time NOTNULL AND departure ISNULL)
UNION ALL
SELECT trip_id, stop_sequence, 'untimed_end'
FROM calls
WHERE (place = 1 AND departure IS NULL) OR (is_last AND arrival IS NULL)
UNION ALL
SELECT trip_id, stop_sequence, 'departs_before_arrival' FROM calls WHERE departure < arrival
UNION ALL
SELECT DISTINCT c.trip_id, c.stop_sequence, 'runs_backwards'
FROM calls c JOIN calls earlier ON earlier.trip_id = c.trip_id AND earlier.place < c.place
WHERE least(c.arrival, c.departure) < greatest(earlier.arrival, earlier.departure)
