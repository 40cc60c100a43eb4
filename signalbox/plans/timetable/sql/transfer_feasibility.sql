WITH rules AS (
    FROM clean_transfers
    WHERE from_trip_id NOTNULL AND to_trip_id NOTNULL AND transfer_type IS DISTINCT FROM 3
),
shared AS (
    SELECT row_id, count(*) AS days
    FROM rules
    JOIN runs a ON a.trip_id = from_trip_id
    JOIN runs b ON b.trip_id = to_trip_id AND b.service_date = a.service_date
    GROUP BY ALL
)
SELECT DISTINCT ON (r.row_id)
    r.row_id,
    from_trip_id,
    to_trip_id,
    b.departure - a.arrival - coalesce(min_transfer_time, 0) AS slack_seconds,
    coalesce(shared.days, 0) AS shared_days,
    CASE
        WHEN a.place IS NULL OR b.place IS NULL THEN 'no_call'
        WHEN slack_seconds IS NULL THEN 'untimed'
        WHEN shared_days = 0 THEN 'no_shared_day'
        WHEN slack_seconds < 0 THEN 'too_tight'
        ELSE 'ok'
    END AS status
FROM rules r
LEFT JOIN shared ON shared.row_id = r.row_id
LEFT JOIN calls a ON a.trip_id = from_trip_id AND a.stop_id = from_stop_id
LEFT JOIN calls b ON b.trip_id = to_trip_id AND b.stop_id = to_stop_id
ORDER BY r.row_id, a.place DESC, b.place
