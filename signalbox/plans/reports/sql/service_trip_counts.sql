SELECT
    service_id,
    total_trips,
    CASE
        WHEN total_trips IN (0, 1, 5) THEN 'Low Frequency/Special'
        WHEN total_trips < 5 THEN 'Medium Frequency'
        ELSE 'High Frequency'
    END AS frequency_category
FROM service_sizes
