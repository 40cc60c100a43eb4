SELECT
    table_name,
    count(row_id) AS total_rows,
    count(*) FILTER (NOT is_valid) AS quarantined_rows,
    count(DISTINCT identity) FILTER (is_valid) + count(*) FILTER (is_valid AND identity IS NULL)
        AS inserted_rows,
    total_rows - quarantined_rows - inserted_rows AS skipped_rows
FROM feed_tables LEFT JOIN offered_rows USING (table_name)
GROUP BY table_name
