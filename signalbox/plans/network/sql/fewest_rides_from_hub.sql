WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.station_id AS source, b.station_id AS target
    FROM calls a JOIN calls b ON b.trip_id = a.trip_id AND b.place > a.place
    WHERE a.can_board AND b.can_alight AND a.station_id <> b.station_id
),
reached(station_id, rides) USING KEY (station_id) AS (
    SELECT 'S100', 0::BIGINT
    UNION ALL
    SELECT DISTINCT target, rides + 1
    FROM reached JOIN links ON source = station_id
    WHERE target NOT IN (SELECT station_id FROM recurring.reached)
)
SELECT DISTINCT station_id, rides
FROM calls LEFT JOIN reached USING (station_id)
WHERE station_id IS NOT NULL
