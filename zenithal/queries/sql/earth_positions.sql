SELECT request_id, day_no, earth_x AS x_au, earth_y AS y_au, earth_z AS z_au
FROM oriented_places
WHERE request_id IS NOT NULL
