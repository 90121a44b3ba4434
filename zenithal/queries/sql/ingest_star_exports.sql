SELECT hip, v[2] AS magnitude, v[3] AS parallax_mas, v[4] AS ra_mas_per_year,
       v[5] AS dec_mas_per_year, v[7] AS dec_degrees, v[6] / 15 AS ra_hours,
       1991.25e0 AS epoch_year, file_id, line_no
FROM (SELECT *, try_cast(texts[1] AS BIGINT) AS hip, [try_cast(t AS DOUBLE) FOR t IN texts] AS v
      FROM export_lines WHERE is_good)
WHERE v[6] IS NOT NULL AND v[7] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hip ORDER BY (landed_at, file_id, line_no) DESC) = 1
