SELECT 'stars' AS table_name, * FROM catalog_stars
UNION ALL BY NAME
SELECT 'constellation_boundaries' AS table_name, * FROM catalog_boundaries
UNION ALL BY NAME
SELECT 'constellation_edges' AS table_name, * FROM catalog_edges
