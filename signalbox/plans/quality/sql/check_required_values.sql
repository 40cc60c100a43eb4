WITH cells(table_name, delivery_no, row_id, column_name, is_missing) AS (
    SELECT
        'calendar_dates', delivery_no, row_id,
        unnest(['service_id', 'date']), unnest([service_id IS NULL, date IS NULL])
    FROM raw_calendar_dates
    UNION ALL
    SELECT
        'stop_times', delivery_no, row_id,
        unnest(['trip_id', 'stop_sequence']), unnest([trip_id IS NULL, stop_sequence IS NULL])
    FROM raw_stop_times
    UNION ALL
    SELECT
        'transfers', delivery_no, row_id,
        unnest(['from_stop_id', 'to_stop_id']), unnest([from_stop_id IS NULL, to_stop_id IS NULL])
    FROM raw_transfers
    UNION ALL
    SELECT
        'translations', delivery_no, row_id,
        unnest(['table_name', 'field_name', 'language']),
        unnest([table_name IS NULL, field_name IS NULL, language IS NULL])
    FROM raw_translations
)
SELECT
    table_name,
    column_name,
    delivery_no,
    count(*) AS row_count,
    count(*) FILTER (is_missing) AS null_count,
    min(row_id) FILTER (is_missing) AS first_row_id
FROM cells
GROUP BY ALL
