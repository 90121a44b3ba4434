SELECT request_id, iau_abbreviation, iau_name, count(*) AS n_stars,
       count(*) FILTER (is_up) AS n_visible,
       CASE WHEN bool_and(is_up) THEN 'whole' WHEN bool_or(is_up) THEN 'partial'
            ELSE 'hidden' END AS visibility,
       avg(x) FILTER (is_up) AS label_x, avg(y) FILTER (is_up) AS label_y
FROM (SELECT DISTINCT * EXCLUDE (line_pos, vertex_pos), x * x + y * y <= 1 AS is_up
      FROM figure_layer)
GROUP BY ALL
