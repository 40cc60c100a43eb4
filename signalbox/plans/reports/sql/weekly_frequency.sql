WITH weekly AS (
    SELECT count(*) // count(DISTINCT date_trunc('week', service_date)) AS days
    FROM service_days
    GROUP BY service_id
)
SELECT
    CASE
        WHEN days < 2 THEN 'Low Frequency/Special'
        WHEN days < 5 THEN 'Medium Frequency'
        ELSE 'High Frequency'
    END AS frequency_category,
    count(*) AS service_count,
    ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2) / 100 AS percentage_share
FROM weekly
GROUP BY 1
ORDER BY service_count DESC, frequency_category
