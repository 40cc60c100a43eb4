WITH itineraries AS (
    SELECT trip_id, route_id, list((stop_id, arrival, departure) ORDER BY place) AS itinerary
    FROM calls JOIN clean_trips USING (trip_id)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
),
duplicates AS (
    SELECT trip_id, min(trip_id) OVER same AS kept_trip_id, count(*) OVER same AS group_size
    FROM itineraries
    WINDOW same AS (PARTITION BY route_id, itinerary)
    QUALIFY trip_id <> kept_trip_id
)
SELECT d.*, count(kept.service_date) AS shared_days
FROM duplicates d
LEFT JOIN runs own ON own.trip_id = d.trip_id
LEFT JOIN runs kept ON kept.trip_id = d.kept_trip_id AND kept.service_date = own.service_date
GROUP BY ALL
