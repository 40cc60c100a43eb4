WITH events AS (
    SELECT
        stop_id,
        unnest([midnight + arrival, midnight + departure + 60]) AS moment,
        unnest([1, -1]) AS change
    FROM dated_calls JOIN places USING (stop_id)
    WHERE arrival <= departure AND platform_code IS NOT NULL
),
arrivals AS (
    SELECT
        stop_id,
        sum(change) OVER (PARTITION BY stop_id ORDER BY moment, change ROWS UNBOUNDED PRECEDING)
            AS present
    FROM events
    QUALIFY change = 1
)
SELECT
    stop_id,
    count(*) AS occupations,
    sum(present - 1)::BIGINT AS conflicting_pairs,
    max(present)::BIGINT AS max_at_once
FROM arrivals
GROUP BY stop_id
HAVING conflicting_pairs > 0
