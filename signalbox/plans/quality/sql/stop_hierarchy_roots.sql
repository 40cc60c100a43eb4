WITH RECURSIVE descent(stop_id, status, root_stop_id, depth) AS (
    SELECT stop_id, 'ok', stop_id, 0::BIGINT FROM places WHERE parent_station IS NULL
    UNION ALL
    SELECT stop_id, 'dangling', NULL, NULL
    FROM places
    WHERE parent_station NOT IN (SELECT stop_id FROM places)
    UNION ALL
    SELECT p.stop_id, d.status, d.root_stop_id, d.depth + 1
    FROM descent d JOIN places p ON p.parent_station = d.stop_id
)
SELECT stop_id, coalesce(status, 'loop') AS status, root_stop_id, depth
FROM places LEFT JOIN descent USING (stop_id)
