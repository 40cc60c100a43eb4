-- Do headsigns name the stop where a trip really ends? First the termini; then the comparison.
CREATE OR REPLACE TEMPORARY VIEW termini AS
SELECT last_calls.trip_id, stops.stop_name AS terminus
FROM (
    /* The last call alone decides; neither an earlier call nor the parent station stands in. */
    SELECT trip_id, max_by(stop_id, stop_sequence) AS stop_id FROM stop_times GROUP BY trip_id
) AS last_calls
JOIN stops ON stops.stop_id = last_calls.stop_id;

SELECT
    trips.route_id,
    CASE
        WHEN trips.trip_headsign IS NULL THEN 'unknown; no headsign'
        WHEN termini.terminus IS NULL THEN 'unknown; no terminus'
        WHEN trips.trip_headsign = termini.terminus THEN 'same'
        ELSE 'different'
    END AS outcome,
    count(*) AS trip_count
FROM trips
LEFT JOIN termini ON termini.trip_id = trips.trip_id
WHERE trips.trip_id IS NOT NULL
GROUP BY ALL;
-- Case and spaces count; a headsign that differs only in them is 'different'.
