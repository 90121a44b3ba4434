SELECT culture_id, iau_abbreviation, src_pos, vertex_order = n_vertices - 1 AS is_closing,
       ra_hours, dec_degrees
FROM ring_vertices
