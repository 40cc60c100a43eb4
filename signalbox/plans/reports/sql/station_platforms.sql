SELECT child.stop_id, child.platform_code, s.stop_id AS station_id, s.stop_name AS station_name
FROM places child JOIN places s ON s.stop_id = child.parent_station
