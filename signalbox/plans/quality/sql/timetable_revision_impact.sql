WITH revised_trips AS (
    SELECT DISTINCT ON (trip_id) * FROM raw_trips WHERE trip_id IS NOT NULL
    ORDER BY delivery_no DESC, row_id
), revised_calls AS (
    SELECT DISTINCT ON (trip_id, stop_sequence) * FROM valid_stop_times
    ORDER BY delivery_no DESC, row_id
), revised_calendar AS (
    SELECT DISTINCT ON (service_id) * FROM raw_calendar ORDER BY delivery_no DESC, row_id
), revised_dates AS (
    SELECT DISTINCT ON (service_id, date) * FROM valid_calendar_dates JOIN valid_dates ON text = date
    ORDER BY delivery_no DESC, row_id
), revised_days AS (
    SELECT service_id, day::DATE AS service_date
    FROM (
        SELECT c.*, unnest(generate_series(s.day, e.day, INTERVAL 1 DAY)) AS day
        FROM revised_calendar c
        JOIN valid_dates s ON s.text = c.start_date
        JOIN valid_dates e ON e.text = c.end_date
    )
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
    UNION SELECT service_id, day FROM revised_dates WHERE exception_type = 1
    EXCEPT SELECT service_id, day FROM revised_dates WHERE exception_type = 2
), changes AS (
    SELECT trip_id, count(*) AS changed_calls
    FROM calls c
    JOIN revised_calls r USING (trip_id, stop_sequence)
    LEFT JOIN valid_times a ON a.text = r.arrival_time
    LEFT JOIN valid_times d ON d.text = r.departure_time
    WHERE c.stop_id IS DISTINCT FROM r.stop_id
        OR c.arrival IS DISTINCT FROM a.seconds
        OR c.departure IS DISTINCT FROM d.seconds
    GROUP BY trip_id
), compared AS (
    SELECT
        trip_id, service_date,
        CASE WHEN was AND stays THEN 'altered' WHEN was THEN 'cancelled' ELSE 'added' END AS status
    FROM (SELECT trip_id, service_date, true AS was FROM runs)
    FULL JOIN (
        SELECT trip_id, service_date, true AS stays
        FROM revised_trips JOIN revised_days USING (service_id)
    ) USING (trip_id, service_date)
)
SELECT trip_id, service_date, route_id, status, coalesce(changed_calls, 0) AS changed_calls
FROM compared JOIN revised_trips USING (trip_id) LEFT JOIN changes USING (trip_id)
WHERE status <> 'altered' OR changes.changed_calls > 0
