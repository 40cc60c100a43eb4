WITH ranges AS (
    SELECT service_id, min(service_date) AS first_day, max(service_date) AS last_day
    FROM service_days
    GROUP BY ALL
),
weekdays AS (
    SELECT
        r.service_id,
        isodow(r.day) AS weekday_no,
        count(s.service_date) AS served,
        count(*) - served AS unserved
    FROM (
        SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM ranges
    ) r
    LEFT JOIN service_days s ON s.service_id = r.service_id AND s.service_date = r.day
    GROUP BY 1, 2
),
patterns AS (
    SELECT
        service_id,
        list(weekday_no) FILTER (served > unserved) AS flagged,
        sum(if(served > unserved, 0, served))::BIGINT AS added_dates,
        sum(if(served > unserved, unserved, 0))::BIGINT AS removed_dates
    FROM weekdays
    GROUP BY ALL
)
SELECT
    ranges.*,
    array_to_string([if(list_contains(flagged, n), '1', '0') FOR n IN range(1, 8)], '')
        AS weekday_pattern,
    added_dates,
    removed_dates
FROM ranges JOIN patterns USING (service_id)
