SELECT request_id, obs_utc, reject_reason FROM checked_places WHERE request_id IS NOT NULL
