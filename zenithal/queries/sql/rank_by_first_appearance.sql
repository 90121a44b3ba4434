SELECT culture_id, iau_abbreviation, first_src_pos, row_number() OVER appearance AS ring_rank,
       (sum(n_vertices) OVER appearance - n_vertices)::BIGINT AS first_id
FROM first_ring_vertex
WINDOW appearance AS (ORDER BY first_src_pos)
