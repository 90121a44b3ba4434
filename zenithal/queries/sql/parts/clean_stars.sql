-- The catalogue rows that have a position, with unit vector r and yearly motion m in radians.
SELECT hip, field_id, ra_icrs,
       if(isfinite(vmag), vmag, NULL) AS magnitude,
       if(isfinite(plx), plx, NULL) AS parallax_mas,
       if(isfinite(pm_ra), pm_ra, NULL) AS ra_mas_per_year,
       if(isfinite(pm_de), pm_de, NULL) AS dec_mas_per_year,
       de_icrs AS dec_degrees, ra_icrs / 15 AS ra_hours, 1991.25e0 AS epoch_year,
       radians(ra_icrs % 360) AS a, radians(de_icrs) AS b,
       cos(b) * cos(a) AS rx, cos(b) * sin(a) AS ry, sin(b) AS rz,
       radians(coalesce(ra_mas_per_year, 0) / 3.6e6) AS eastward,
       radians(coalesce(dec_mas_per_year, 0) / 3.6e6) AS northward,
       -eastward * sin(a) - northward * sin(b) * cos(a) AS mx,
       eastward * cos(a) - northward * sin(b) * sin(a) AS my,
       northward * cos(b) AS mz,
       radians(if(parallax_mas > 0, parallax_mas, 1e-6) / 3.6e6) AS parallax
FROM star_catalog
WHERE isfinite(ra_icrs) AND isfinite(de_icrs)
