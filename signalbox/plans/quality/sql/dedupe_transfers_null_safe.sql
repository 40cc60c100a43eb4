SELECT
    row_id, from_stop_id, to_stop_id, from_trip_id, to_trip_id, transfer_type, min_transfer_time,
    count(*) OVER same_key AS copies
FROM valid_transfers
WINDOW same_key AS (PARTITION BY from_stop_id, to_stop_id, from_trip_id, to_trip_id)
QUALIFY row_id = min(row_id) OVER same_key
