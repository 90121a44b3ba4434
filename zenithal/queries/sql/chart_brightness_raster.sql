SELECT obs_id, least(floor(128 * (x + 1)), 255)::INT AS pixel_x,
       least(floor(128 * (1 - y)), 255)::INT AS pixel_y,
       count(*) AS n_stars, sum(10 ** (-0.4 * magnitude)) AS flux
FROM star_layer
WHERE magnitude IS NOT NULL AND x * x + y * y <= 1
GROUP BY ALL
