SELECT request_id, day_no, earth_x, earth_y, earth_z
FROM checked_places
WHERE request_id IS NOT NULL
