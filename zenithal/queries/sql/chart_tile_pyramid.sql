SELECT obs_id, zoom, least(floor(2 ** zoom * (x + 1) / 2), 2 ** zoom - 1)::INT AS tile_x,
       least(floor(2 ** zoom * (1 - y) / 2), 2 ** zoom - 1)::INT AS tile_y,
       row_number() OVER (tile ORDER BY magnitude NULLS LAST, hip)::INT AS star_rank,
       hip, count(*) OVER tile AS n_in_tile
FROM (SELECT *, unnest(range(7))::INT AS zoom FROM star_layer WHERE x * x + y * y <= 1)
WINDOW tile AS (PARTITION BY obs_id, zoom, tile_x, tile_y)
QUALIFY star_rank <= 20
