-- The known stars of the lines that have at least two.
SELECT *, (dense_rank() OVER (PARTITION BY culture_id, iau_abbreviation, iau_name
                              ORDER BY segment) - 1)::INT AS line_pos
FROM (SELECT culture_id, iau_abbreviation, iau_name, segment, hip,
             (row_number() OVER (line ORDER BY id) - 1)::INT AS vertex_pos,
             lead(hip) OVER (line ORDER BY id) AS next_hip
      FROM catalog_edges JOIN clean_stars USING (hip)
      WINDOW line AS (PARTITION BY culture_id, iau_abbreviation, iau_name, segment)
      QUALIFY count(*) OVER line >= 2)
