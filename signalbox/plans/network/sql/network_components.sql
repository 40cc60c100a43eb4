WITH RECURSIVE nodes AS (
    SELECT DISTINCT station_id FROM calls WHERE station_id IS NOT NULL
),
links(one, other) AS (
    SELECT from_station_id, to_station_id FROM legs
    UNION
    SELECT a.station_id, b.station_id
    FROM clean_transfers
    JOIN places a ON a.stop_id = from_stop_id
    JOIN places b ON b.stop_id = to_stop_id
    WHERE transfer_type IS DISTINCT FROM 3
),
edges AS MATERIALIZED (
    SELECT unnest([one, other]) AS source, unnest([other, one]) AS target
    FROM links
    WHERE one IN (FROM nodes) AND other IN (FROM nodes)
),
lowest(station_id, component_id) USING KEY (station_id) AS (
    SELECT station_id, station_id FROM nodes
    UNION ALL
    SELECT target, min(changed.component_id)
    FROM lowest changed
    JOIN edges ON source = changed.station_id
    JOIN recurring.lowest known ON known.station_id = target
    WHERE changed.component_id < known.component_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
