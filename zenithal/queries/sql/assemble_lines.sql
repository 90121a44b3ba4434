SELECT culture_id, iau_abbreviation, iau_name, segment,
       '[' || string_agg(hip, ',' ORDER BY vertex_pos) || ']' AS hips
FROM drawn_vertices
GROUP BY ALL
