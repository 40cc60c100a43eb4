WITH active AS (
    SELECT
        route_id,
        date_trunc('month', service_date)::DATE AS month_start,
        count(*) AS total,
        count(DISTINCT service_date) AS days,
        sum(end_seconds - start_seconds) FILTER (end_seconds > start_seconds) AS seconds
    FROM runs LEFT JOIN trip_ends USING (trip_id)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT
        route_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM active
    GROUP BY route_id
)
SELECT
    route_id,
    month_start,
    coalesce(total, 0) AS run_count,
    coalesce(days, 0) AS active_days,
    coalesce(seconds, 0)::BIGINT AS running_seconds,
    run_count - lag(run_count) OVER (PARTITION BY route_id ORDER BY month_start) AS run_change
FROM months LEFT JOIN active USING (route_id, month_start)
