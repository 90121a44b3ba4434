SELECT culture_id, iau_abbreviation, iau_name,
       '[' || string_agg(hips, ',' ORDER BY segment) || ']' AS hips
FROM assemble_lines
GROUP BY ALL
