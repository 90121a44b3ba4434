SELECT floor(latitude)::INT AS lat_cell,
       floor(if(longitude = 180, -180, longitude))::INT AS lon_cell,
       count(*) AS n_requests, sum(count(*)) OVER ()::BIGINT AS n_total
FROM oriented_places
WHERE request_id IS NOT NULL
GROUP BY lat_cell, lon_cell
QUALIFY 100 * n_requests >= n_total
