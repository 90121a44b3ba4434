SELECT culture_id, iau_abbreviation, vertex_order, src_pos FROM ring_vertices
