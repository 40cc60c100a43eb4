SELECT
    row_id, delivery_no, trip_id, stop_sequence, stop_id, arrival_time, departure_time,
    stop_headsign, pickup_type, drop_off_type, shape_dist_traveled,
    min(delivery_no) OVER same_key AS first_delivery_no
FROM valid_stop_times
WINDOW same_key AS (PARTITION BY trip_id, stop_sequence)
QUALIFY row_number() OVER (same_key ORDER BY delivery_no DESC, row_id) = 1
