-- The boundary points in order, and each ring's first one once more.
WITH numbered AS (
    SELECT *, (row_number() OVER (ring ORDER BY src_pos) - 1)::INT AS vertex_order,
           count(*) OVER ring + 1 AS n_vertices, min(src_pos) OVER ring AS first_src_pos
    FROM ring_points
    WINDOW ring AS (PARTITION BY culture_id, iau_abbreviation)
)
SELECT * FROM numbered
UNION ALL
SELECT * REPLACE ((n_vertices - 1)::INT AS vertex_order) FROM numbered WHERE vertex_order = 0
