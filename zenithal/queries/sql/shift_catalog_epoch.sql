SELECT hip, (degrees(atan2(y, x)) / 15 + 24) % 24 AS ra_hours,
       degrees(atan2(z, sqrt(x * x + y * y))) AS dec_degrees, 2000e0 AS epoch_year
FROM (SELECT hip, rx + 8.75 * mx AS x, ry + 8.75 * my AS y, rz + 8.75 * mz AS z FROM clean_stars)
