WITH candidates AS (
    FROM clean_translations
    WHERE table_name = 'stops' AND field_name = 'stop_name' AND translation IS NOT NULL
        AND language IN ('fr', 'nl', 'de', 'en')
),
options(stop_id, language, display_name, name_source, preference, row_id) AS (
    SELECT stop_id, language, translation, 'record', 1, c.row_id
    FROM places JOIN candidates c ON record_id = stop_id
    UNION ALL
    SELECT stop_id, language, translation, 'value', 2, c.row_id
    FROM places JOIN candidates c ON field_value = stop_name AND record_id IS NULL
    UNION ALL
    SELECT stop_id, unnest(['fr', 'nl', 'de', 'en']), stop_name, 'original', 3, row_id FROM places
)
SELECT DISTINCT ON (stop_id, language) stop_id, language, display_name, name_source
FROM options
ORDER BY stop_id, language, preference, row_id
