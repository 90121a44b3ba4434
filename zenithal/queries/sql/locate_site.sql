SELECT request_id, degrees(geocentric) AS geocentric_latitude,
       cos(geocentric) * cos(radians(longitude)) AS site_x,
       cos(geocentric) * sin(radians(longitude)) AS site_y, sin(geocentric) AS site_z
FROM oriented_places
WHERE request_id IS NOT NULL
