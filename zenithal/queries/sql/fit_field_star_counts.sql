SELECT field_id, max(so_far) AS n_stars, count(*) AS n_points,
       if(n_points >= 3, regr_slope(log10(so_far), magnitude), NULL) AS slope,
       if(n_points >= 3, regr_intercept(log10(so_far), magnitude), NULL) AS intercept,
       if(n_points >= 3, regr_r2(log10(so_far), magnitude), NULL) AS r_squared
FROM (SELECT DISTINCT field_id, magnitude,
             count(*) OVER (PARTITION BY field_id ORDER BY magnitude) AS so_far
      FROM clean_stars WHERE field_id IS NOT NULL AND magnitude IS NOT NULL)
GROUP BY field_id
