WITH pieces AS (
    SELECT
        agency_id,
        service_date + days_later::INTEGER AS calendar_date,
        greatest(start_seconds - days_later * 86400, 0) AS begins,
        end_seconds - days_later * 86400 AS ends
    FROM (
        SELECT
            *, unnest(range(start_seconds // 86400, (end_seconds - 1) // 86400 + 1)) AS days_later
        FROM runs JOIN trip_ends USING (trip_id) JOIN clean_routes USING (route_id)
        WHERE agency_id IS NOT NULL AND end_seconds > start_seconds
    )
),
events AS (
    SELECT agency_id, calendar_date, unnest([begins, ends]) AS seconds, unnest([1, -1]) AS change
    FROM pieces
)
SELECT DISTINCT ON (agency_id, calendar_date)
    agency_id,
    calendar_date,
    count(*) OVER same_date // 2 AS active_runs,
    (sum(change) OVER (same_date ORDER BY seconds))::BIGINT AS peak_runs,
    seconds AS peak_seconds
FROM events
WINDOW same_date AS (PARTITION BY agency_id, calendar_date)
ORDER BY agency_id, calendar_date, peak_runs DESC, peak_seconds
