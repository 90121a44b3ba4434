SELECT culture_id, iau_abbreviation, iau_name, vertex_order, ra_hours, dec_degrees
FROM ring_vertices
NATURAL JOIN (SELECT DISTINCT culture_id, iau_abbreviation, iau_name FROM filter_integer_tokens)
