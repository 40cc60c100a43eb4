SELECT
    row_id, trip_id, stop_sequence, stop_id, arrival_time, departure_time, stop_headsign,
    pickup_type, drop_off_type, shape_dist_traveled,
    count(*) OVER same_key AS copies
FROM valid_stop_times
WINDOW same_key AS (PARTITION BY trip_id, stop_sequence)
QUALIFY row_id = min(row_id) OVER same_key
