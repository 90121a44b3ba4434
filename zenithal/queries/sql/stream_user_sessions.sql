WITH marked AS (
    SELECT *, requested_at > INTERVAL 30 MINUTE
              + lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) AS is_new
    FROM timed_places WHERE user_id IS NOT NULL
)
SELECT user_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS n_requests, min(obs_utc) AS min_obs_utc, max(obs_utc) AS max_obs_utc
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY requested_at) AS n
      FROM marked)
GROUP BY user_id, n
