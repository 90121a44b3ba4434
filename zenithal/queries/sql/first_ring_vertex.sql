SELECT culture_id, iau_abbreviation, first_src_pos, ra_hours, dec_degrees, n_vertices
FROM ring_vertices
WHERE vertex_order = 0
