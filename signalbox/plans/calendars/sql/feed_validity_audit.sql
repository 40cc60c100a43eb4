WITH periods AS (
    SELECT feed_id, s.day AS first_day, e.day AS last_day
    FROM clean_feed_info
    LEFT JOIN valid_dates s ON s.text = feed_start_date
    LEFT JOIN valid_dates e ON e.text = feed_end_date
    WHERE feed_id IS NOT NULL
),
measured AS (
    SELECT
        feed_id,
        (SELECT count(*) FROM runs WHERE service_date < first_day) AS runs_before,
        (SELECT count(*) FROM runs WHERE service_date BETWEEN first_day AND last_day)
            AS runs_inside,
        (SELECT count(*) FROM runs WHERE service_date > last_day) AS runs_after,
        last_day - first_day + 1 - (
            SELECT count(DISTINCT service_date)
            FROM runs
            WHERE service_date BETWEEN first_day AND last_day
        ) AS idle_days
    FROM periods
    WHERE first_day <= last_day
)
SELECT
    feed_id,
    CASE first_day <= last_day WHEN true THEN 'ok' WHEN false THEN 'reversed' ELSE 'undated' END
        AS status,
    measured.* EXCLUDE (feed_id)
FROM periods LEFT JOIN measured USING (feed_id)
