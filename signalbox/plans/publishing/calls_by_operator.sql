-- The size of each operator's network by mode, along the chain from routes to stops.
SELECT
    routes.agency_id,
    routes.route_type,
    count(DISTINCT routes.route_id) AS route_count,
    count(DISTINCT trips.trip_id) AS trip_count,
    count(DISTINCT stops.stop_id) AS stop_count,
    count(*) AS call_count
FROM routes
JOIN trips ON trips.route_id = routes.route_id
JOIN stop_times ON stop_times.trip_id = trips.trip_id
JOIN stops ON stops.stop_id = stop_times.stop_id
GROUP BY routes.agency_id, routes.route_type;
