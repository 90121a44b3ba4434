SELECT culture_id, iau_abbreviation, vertex_order, ra_hours, dec_degrees
FROM ring_vertices
WHERE n_vertices >= 4
