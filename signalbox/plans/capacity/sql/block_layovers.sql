SELECT
    trip_id,
    block_id,
    service_id,
    lead(trip_id) OVER block AS next_trip_id,
    lead(start_seconds) OVER block - end_seconds AS layover_seconds,
    lead(origin_station_id) OVER block = final_station_id AS same_station
FROM clean_trips JOIN trip_ends USING (trip_id)
WHERE block_id NOTNULL AND service_id NOTNULL AND start_seconds NOTNULL AND end_seconds NOTNULL
WINDOW block AS (PARTITION BY block_id, service_id ORDER BY start_seconds, trip_id)
QUALIFY next_trip_id IS NOT NULL
