WITH shapes AS (
    SELECT 'constellation_edges' AS layer, culture_id, iau_abbreviation, iau_name FROM figure_stars
    UNION
    SELECT 'constellation_boundaries', culture_id, iau_abbreviation, iau_name
    FROM join_boundary_names WHERE vertex_order = 3
)
SELECT layer, row_number() OVER (PARTITION BY layer
                                 ORDER BY obs_id, hip, iau_abbreviation, iau_name) AS feature_no,
       obs_id, hip, iau_abbreviation, iau_name
FROM (SELECT 'stars' AS layer, obs_id, hip FROM star_layer
      UNION ALL BY NAME
      SELECT shapes.*, obs_id FROM shapes JOIN chart_frames USING (culture_id))
WHERE obs_id IS NOT NULL
