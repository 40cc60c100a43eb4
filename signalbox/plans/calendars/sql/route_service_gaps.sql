SELECT
    route_id,
    service_date + 1 AS gap_start,
    lead(service_date) OVER (PARTITION BY route_id ORDER BY service_date) - 1 AS gap_end,
    gap_end - gap_start + 1 AS gap_days
FROM (SELECT DISTINCT route_id, service_date FROM runs WHERE route_id IS NOT NULL)
QUALIFY gap_days >= 3
