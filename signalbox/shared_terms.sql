-- Terms that the job definitions share, stated over the raw tables.
WITH

-- raw_<table>: every row, with empty text as null.
raw_agency AS (
    SELECT row_id, delivery_no, nullif(COLUMNS(* EXCLUDE (row_id, delivery_no)), '')
    FROM agency
),
raw_routes AS (
    SELECT
        row_id, delivery_no, route_type,
        nullif(COLUMNS(* EXCLUDE (row_id, delivery_no, route_type)), '')
    FROM routes
),
raw_calendar AS (
    SELECT
        row_id, delivery_no, monday, tuesday, wednesday, thursday, friday, saturday,
        sunday,
        nullif(COLUMNS(* EXCLUDE (
            row_id, delivery_no, monday, tuesday, wednesday, thursday, friday,
            saturday, sunday
        )), '')
    FROM calendar
),
raw_calendar_dates AS (
    SELECT
        row_id, delivery_no, exception_type,
        nullif(COLUMNS(* EXCLUDE (row_id, delivery_no, exception_type)), '')
    FROM calendar_dates
),
raw_trips AS (
    SELECT
        row_id, delivery_no, direction_id, wheelchair_accessible, bikes_allowed,
        nullif(COLUMNS(* EXCLUDE (
            row_id, delivery_no, direction_id, wheelchair_accessible, bikes_allowed
        )), '')
    FROM trips
),
raw_stops AS (
    SELECT
        row_id, delivery_no, stop_lat, stop_lon, location_type,
        nullif(COLUMNS(* EXCLUDE (row_id, delivery_no, stop_lat, stop_lon, location_type)), '')
    FROM stops
),
raw_stop_times AS (
    SELECT
        row_id, delivery_no, stop_sequence, pickup_type, drop_off_type,
        shape_dist_traveled,
        nullif(COLUMNS(* EXCLUDE (
            row_id, delivery_no, stop_sequence, pickup_type, drop_off_type,
            shape_dist_traveled
        )), '')
    FROM stop_times
),
raw_transfers AS (
    SELECT
        row_id, delivery_no, transfer_type, min_transfer_time,
        nullif(COLUMNS(* EXCLUDE (row_id, delivery_no, transfer_type, min_transfer_time)), '')
    FROM transfers
),
raw_feed_info AS (
    SELECT row_id, delivery_no, nullif(COLUMNS(* EXCLUDE (row_id, delivery_no)), '')
    FROM feed_info
),
raw_translations AS (
    SELECT row_id, delivery_no, nullif(COLUMNS(* EXCLUDE (row_id, delivery_no)), '')
    FROM translations
),

-- valid_<table>: the rows that have their required values.
valid_calendar_dates AS (
    FROM raw_calendar_dates
    WHERE service_id IS NOT NULL AND date IS NOT NULL
),
valid_stop_times AS (
    FROM raw_stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
),
valid_transfers AS (
    FROM raw_transfers
    WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
),
valid_translations AS (
    FROM raw_translations
    WHERE table_name IS NOT NULL AND field_name IS NOT NULL AND language IS NOT NULL
),

-- clean_<table>: what a lenient load stores.
clean_agency AS (
    FROM raw_agency
    QUALIFY agency_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY agency_id)
),
clean_routes AS (
    FROM raw_routes
    QUALIFY route_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY route_id)
),
clean_calendar AS (
    FROM raw_calendar
    QUALIFY service_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY service_id)
),
clean_calendar_dates AS (
    FROM valid_calendar_dates
    QUALIFY row_id = min(row_id) OVER (PARTITION BY service_id, date)
),
clean_trips AS (
    FROM raw_trips
    QUALIFY trip_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY trip_id)
),
clean_stops AS (
    FROM raw_stops
    QUALIFY stop_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY stop_id)
),
clean_stop_times AS (
    FROM valid_stop_times
    QUALIFY row_id = min(row_id) OVER (PARTITION BY trip_id, stop_sequence)
),
clean_transfers AS (
    FROM valid_transfers
    QUALIFY from_trip_id IS NULL OR to_trip_id IS NULL
        OR row_id = min(row_id) OVER (
            PARTITION BY from_stop_id, to_stop_id, from_trip_id, to_trip_id
        )
),
clean_feed_info AS (
    FROM raw_feed_info
    QUALIFY feed_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY feed_id)
),
clean_translations AS (
    FROM valid_translations
    QUALIFY row_id = CASE
        WHEN field_value IS NULL THEN min(row_id) OVER (
            PARTITION BY
                table_name, field_name, field_value, language, record_id, record_sub_id, translation
        )
        ELSE min(row_id) OVER (PARTITION BY table_name, field_name, field_value, language)
    END
),

feed_tables(table_name) AS (
    VALUES ('agency'), ('routes'), ('calendar'), ('calendar_dates'), ('trips'), ('stops'),
        ('stop_times'), ('transfers'), ('feed_info'), ('translations')
),

-- Every raw row of every table: whether it has its required values, and the identity under which it
-- conflicts with other rows, which is null if it never does.
offered_rows(table_name, row_id, delivery_no, is_valid, identity) AS (
    SELECT 'agency', row_id, delivery_no, true, agency_id FROM raw_agency
    UNION ALL SELECT 'routes', row_id, delivery_no, true, route_id FROM raw_routes
    UNION ALL SELECT 'calendar', row_id, delivery_no, true, service_id FROM raw_calendar
    UNION ALL SELECT 'trips', row_id, delivery_no, true, trip_id FROM raw_trips
    UNION ALL SELECT 'stops', row_id, delivery_no, true, stop_id FROM raw_stops
    UNION ALL SELECT 'feed_info', row_id, delivery_no, true, feed_id FROM raw_feed_info
    UNION ALL
    SELECT
        'calendar_dates', row_id, delivery_no, service_id IS NOT NULL AND date IS NOT NULL,
        json_array(service_id, date)::VARCHAR
    FROM raw_calendar_dates
    UNION ALL
    SELECT
        'stop_times', row_id, delivery_no, trip_id IS NOT NULL AND stop_sequence IS NOT NULL,
        json_array(trip_id, stop_sequence)::VARCHAR
    FROM raw_stop_times
    UNION ALL
    SELECT
        'transfers', row_id, delivery_no, from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL,
        CASE WHEN from_trip_id IS NOT NULL AND to_trip_id IS NOT NULL
            THEN json_array(from_stop_id, to_stop_id, from_trip_id, to_trip_id)::VARCHAR
        END
    FROM raw_transfers
    UNION ALL
    SELECT
        'translations', row_id, delivery_no,
        table_name IS NOT NULL AND field_name IS NOT NULL AND language IS NOT NULL,
        CASE WHEN field_value IS NULL
            THEN json_array(table_name, field_name, language, record_id, record_sub_id, translation)
            ELSE json_array(table_name, field_name, language, field_value)
        END::VARCHAR
    FROM raw_translations
),

-- Each listed stop with its station and, if valid, its position in radians.
places AS (
    SELECT
        *,
        coalesce(parent_station, stop_id) AS station_id,
        abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
            AS located,
        CASE WHEN located THEN radians(stop_lat) END AS lat,
        CASE WHEN located THEN radians(stop_lon) END AS lon
    FROM clean_stops
    WHERE stop_id IS NOT NULL
),

valid_times AS (
    SELECT
        text,
        try_cast(split_part(text, ':', 1) AS TINYINT) * 3600::BIGINT
            + try_cast(split_part(text, ':', 2) AS TINYINT) * 60::BIGINT
            + try_cast(split_part(text, ':', 3) AS TINYINT) AS seconds
    FROM (SELECT DISTINCT unnest([arrival_time, departure_time]) AS text FROM stop_times)
    WHERE regexp_full_match(text, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]')
),

calls AS (
    SELECT
        c.*,
        a.seconds AS arrival,
        d.seconds AS departure,
        p.station_id,
        c.pickup_type IS DISTINCT FROM 1 AS can_board,
        c.drop_off_type IS DISTINCT FROM 1 AS can_alight,
        row_number() OVER (PARTITION BY c.trip_id ORDER BY c.stop_sequence) AS place,
        c.stop_sequence = max(c.stop_sequence) OVER (PARTITION BY c.trip_id) AS is_last
    FROM clean_stop_times c
    LEFT JOIN valid_times a ON a.text = c.arrival_time
    LEFT JOIN valid_times d ON d.text = c.departure_time
    LEFT JOIN places p ON p.stop_id = c.stop_id
),

legs AS (
    SELECT
        a.trip_id,
        a.stop_sequence,
        a.stop_id AS from_stop_id,
        b.stop_id AS to_stop_id,
        a.station_id AS from_station_id,
        b.station_id AS to_station_id,
        b.arrival - a.departure AS run_seconds
    FROM calls a
    JOIN calls b ON b.trip_id = a.trip_id AND b.place = a.place + 1
),

trip_ends AS (
    SELECT
        a.trip_id,
        b.place AS call_count,
        a.stop_id AS origin_stop_id,
        b.stop_id AS final_stop_id,
        a.station_id AS origin_station_id,
        b.station_id AS final_station_id,
        a.departure AS start_seconds,
        b.arrival AS end_seconds,
        b.shape_dist_traveled - a.shape_dist_traveled AS distance_km
    FROM calls a
    JOIN calls b ON b.trip_id = a.trip_id
    WHERE a.place = 1 AND b.is_last
),

valid_dates AS (
    SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
    FROM (
        SELECT unnest([start_date, end_date]) AS text FROM calendar
        UNION SELECT date FROM calendar_dates
        UNION SELECT unnest([feed_start_date, feed_end_date]) FROM feed_info
    )
    WHERE regexp_full_match(text, '[0-9]{8}') AND text >= '0001' AND day IS NOT NULL
),

service_days AS (
    SELECT service_id, day::DATE AS service_date
    FROM (
        SELECT c.*, unnest(generate_series(s.day, e.day, INTERVAL 1 DAY)) AS day
        FROM clean_calendar c
        JOIN valid_dates s ON s.text = c.start_date
        JOIN valid_dates e ON e.text = c.end_date
    )
    WHERE service_id IS NOT NULL
        AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
    UNION
    SELECT service_id, day FROM clean_calendar_dates JOIN valid_dates ON text = date
    WHERE exception_type = 1
    EXCEPT
    SELECT service_id, day FROM clean_calendar_dates JOIN valid_dates ON text = date
    WHERE exception_type = 2
),

service_sizes AS (
    SELECT service_id, count(DISTINCT trip_id) AS total_trips
    FROM clean_calendar LEFT JOIN clean_trips USING (service_id)
    GROUP BY ALL
),

runs AS (
    SELECT trip_id, route_id, direction_id, service_date
    FROM clean_trips JOIN service_days USING (service_id)
    WHERE trip_id IS NOT NULL
),

-- Each call on each service day, whose start is given in seconds since 1970.
dated_calls AS (
    SELECT *, (service_date - DATE '1970-01-01') * 86400 AS midnight
    FROM calls JOIN runs USING (trip_id)
)
