SELECT
    table_name,
    count(row_id) AS offered_rows,
    count(row_id) - count(identity) + count(DISTINCT identity) AS first_inserted,
    count(row_id) - count(identity) AS second_inserted,
    first_inserted + second_inserted AS stored_rows
FROM feed_tables
LEFT JOIN (
    SELECT table_name, row_id, identity FROM offered_rows
    WHERE is_valid AND table_name <> 'transfers'
    UNION ALL
    SELECT
        'transfers', row_id, json_array(from_stop_id, to_stop_id, from_trip_id, to_trip_id)::VARCHAR
    FROM valid_transfers
) USING (table_name)
GROUP BY table_name
