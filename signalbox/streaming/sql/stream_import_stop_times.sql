SELECT
    row_id, delivery_no, trip_id, stop_sequence, stop_id, arrival_time, departure_time,
    stop_headsign, pickup_type, drop_off_type, shape_dist_traveled
FROM clean_stop_times
