SELECT request_id, min(request_id) OVER chart AS chart_id, count(*) OVER chart AS n_requests
FROM oriented_places
WHERE request_id IS NOT NULL
WINDOW chart AS (
    PARTITION BY obs_utc, latitude, if(longitude = -180, 180, longitude), dut1, culture_id)
