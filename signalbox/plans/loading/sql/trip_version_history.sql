WITH editions AS (
    SELECT DISTINCT ON (trip_id, delivery_no)
        trip_id,
        delivery_no,
        struct_pack(
            route_id, service_id, trip_headsign, trip_short_name, direction_id, block_id, shape_id,
            wheelchair_accessible, bikes_allowed
        ) AS details
    FROM raw_trips
    WHERE trip_id IS NOT NULL
    ORDER BY row_id
),
changes AS (
    FROM editions
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY trip_id ORDER BY delivery_no)
)
SELECT
    trip_id,
    details.*,
    row_number() OVER history AS version_no,
    delivery_no AS from_delivery,
    lead(delivery_no) OVER history AS to_delivery
FROM changes
WINDOW history AS (PARTITION BY trip_id ORDER BY delivery_no)
