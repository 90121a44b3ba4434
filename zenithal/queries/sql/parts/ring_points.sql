-- The usable boundary points.
SELECT src_pos, culture_id, cst AS iau_abbreviation, ra_icrs,
       de_icrs AS dec_degrees, ra_icrs / 15 AS ra_hours
FROM boundary_points
WHERE point_type = 'O' AND cst IS NOT NULL AND isfinite(ra_icrs) AND isfinite(de_icrs)
