SELECT request_id, obs_time, obs_utc FROM timed_places WHERE request_id IS NOT NULL
