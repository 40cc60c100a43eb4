SELECT
    CASE
        WHEN total_trips IN (0, 1, 5) THEN 'Low Frequency/Special'
        WHEN total_trips < 5 THEN 'Medium Frequency'
        ELSE 'High Frequency'
    END AS frequency_category,
    count(*) AS service_count,
    ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2) / 100 AS percentage_share
FROM service_sizes
GROUP BY 1
ORDER BY service_count DESC, frequency_category
