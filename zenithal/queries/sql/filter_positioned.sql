SELECT *
FROM (SELECT 'star_catalog' AS source, hip AS row_key, ra_icrs, de_icrs FROM star_catalog
      UNION ALL
      SELECT 'boundary_points', src_pos, ra_icrs, de_icrs FROM boundary_points)
WHERE isfinite(ra_icrs) AND isfinite(de_icrs)
