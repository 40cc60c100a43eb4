SELECT
    service_id,
    min(service_id) OVER (PARTITION BY days) AS canonical_service_id,
    count(*) OVER (PARTITION BY days) AS group_size,
    len(days) AS day_count
FROM (
    SELECT service_id, list(service_date ORDER BY service_date) AS days
    FROM service_days
    GROUP BY ALL
)
