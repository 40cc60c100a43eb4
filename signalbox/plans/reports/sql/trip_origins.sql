SELECT trip_id, stop_sequence, stop_id, departure_time FROM calls WHERE place = 1
