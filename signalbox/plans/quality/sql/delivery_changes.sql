WITH arrivals(table_name, key, whole) AS (
    SELECT 'agency', [agency_id], to_json(r) FROM raw_agency r
    UNION ALL SELECT 'routes', [route_id], to_json(r) FROM raw_routes r
    UNION ALL SELECT 'calendar', [service_id], to_json(r) FROM raw_calendar r
    UNION ALL SELECT 'calendar_dates', [service_id, date], to_json(r) FROM raw_calendar_dates r
    UNION ALL SELECT 'trips', [trip_id], to_json(r) FROM raw_trips r
    -- Adding zero gives both signs of zero one spelling.
    UNION ALL SELECT 'stops', [stop_id], to_json(r)
    FROM (SELECT * REPLACE (stop_lat + 0 AS stop_lat, stop_lon + 0 AS stop_lon) FROM raw_stops) r
    UNION ALL SELECT 'stop_times', [trip_id, stop_sequence::VARCHAR], to_json(r)
    FROM (SELECT * REPLACE (shape_dist_traveled + 0 AS shape_dist_traveled) FROM raw_stop_times) r
    UNION ALL SELECT 'transfers', [from_stop_id, to_stop_id, from_trip_id, to_trip_id], to_json(r)
    FROM raw_transfers r
    UNION ALL SELECT 'feed_info', [feed_id], to_json(r) FROM raw_feed_info r
    UNION ALL SELECT 'translations', [table_name, field_name, field_value, language], to_json(r)
    FROM raw_translations r
), described AS (
    SELECT
        table_name, key, list_count(key) = len(key) AS has_key,
        (whole ->> 'row_id')::BIGINT AS row_id,
        (whole ->> 'delivery_no')::BIGINT AS delivery_no,
        regexp_replace(whole::VARCHAR, '^[{]"row_id":[^,]*,"delivery_no":[^,]*,', '') AS content
    FROM arrivals
), standing AS (
    SELECT
        table_name, min(row_id) AS row_id, arg_min(content, row_id) AS stands,
        lag(stands) OVER (PARTITION BY table_name, key ORDER BY delivery_no) AS stood
    FROM described
    WHERE has_key
    GROUP BY table_name, key, delivery_no
)
SELECT
    delivery_no,
    table_name,
    count(row_id) AS total_rows,
    count(*) FILTER (NOT has_key) AS null_key_rows,
    count(*) FILTER (has_key AND stands IS NULL) AS duplicate_rows,
    count(stands) FILTER (stood IS NULL) AS new_keys,
    count(*) FILTER (stands <> stood) AS corrected_keys,
    count(*) FILTER (stands = stood) AS repeated_keys
FROM (SELECT DISTINCT d.delivery_no, t.table_name FROM described d, feed_tables t)
LEFT JOIN described USING (delivery_no, table_name)
LEFT JOIN standing USING (table_name, row_id)
GROUP BY ALL
