SELECT
    row_id, delivery_no, trip_id, route_id, service_id, trip_headsign, trip_short_name,
    direction_id, block_id, shape_id, wheelchair_accessible, bikes_allowed
FROM raw_trips
QUALIFY delivery_no <> 1 AND (
    trip_id IS NULL
    OR row_number() OVER (PARTITION BY trip_id ORDER BY delivery_no <> 1, row_id) = 1
)
