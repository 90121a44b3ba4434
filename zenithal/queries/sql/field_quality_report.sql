SELECT raw.field_id, count(*) AS n_rows, count(*) - count(s.hip) AS n_dropped,
       count(s.hip) - count(magnitude) AS n_no_magnitude,
       count(s.hip) - count(ra_mas_per_year + dec_mas_per_year) AS n_no_motion,
       count(s.hip) - count(*) FILTER (parallax_mas > 0) AS n_no_parallax,
       min(magnitude) AS min_magnitude, median(magnitude) AS median_magnitude,
       max(magnitude) AS max_magnitude
FROM star_catalog raw LEFT JOIN clean_stars s ON s.hip = raw.hip
GROUP BY raw.field_id
