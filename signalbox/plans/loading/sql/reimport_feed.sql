SELECT
    table_name,
    count(row_id) AS offered_rows,
    count(row_id) - count(identity) + count(DISTINCT identity) AS first_inserted,
    count(row_id) - count(identity) AS second_inserted,
    first_inserted + second_inserted AS stored_rows
FROM feed_tables LEFT JOIN (FROM offered_rows WHERE is_valid) USING (table_name)
GROUP BY table_name
