WITH contents(table_name, row_id, content) AS (
    SELECT 'agency', row_id, to_json(t) FROM raw_agency t
    UNION ALL SELECT 'routes', row_id, to_json(t) FROM raw_routes t
    UNION ALL SELECT 'calendar', row_id, to_json(t) FROM raw_calendar t
    UNION ALL SELECT 'calendar_dates', row_id, to_json(t) FROM valid_calendar_dates t
    UNION ALL SELECT 'trips', row_id, to_json(t) FROM raw_trips t
    UNION ALL SELECT 'stops', row_id, to_json(t) FROM raw_stops t
    UNION ALL SELECT 'stop_times', row_id, to_json(t) FROM valid_stop_times t
    UNION ALL SELECT 'transfers', row_id, to_json(t) FROM valid_transfers t
    UNION ALL SELECT 'feed_info', row_id, to_json(t) FROM raw_feed_info t
    UNION ALL
    SELECT 'translations', row_id, to_json(t) FROM valid_translations t WHERE field_value NOTNULL
),
skipped AS (
    SELECT *, first(row_id) OVER same_key AS kept_row_id, first(content) OVER same_key AS kept
    FROM contents JOIN offered_rows USING (table_name, row_id)
    WHERE identity IS NOT NULL
    WINDOW same_key AS (PARTITION BY table_name, identity ORDER BY row_id)
    QUALIFY row_id <> kept_row_id
)
SELECT table_name, row_id, kept_row_id, list(name ORDER BY name) AS changed_columns
FROM (SELECT *, unnest(json_keys(content)) AS name FROM skipped)
WHERE name NOT IN ('row_id', 'delivery_no') AND (content ->> name) IS DISTINCT FROM (kept ->> name)
GROUP BY ALL
