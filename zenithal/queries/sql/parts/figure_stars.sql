-- The distinct stars on each figure's drawn lines.
SELECT DISTINCT culture_id, iau_abbreviation, iau_name, hip FROM drawn_vertices
