SELECT obs_id, obs_utc, reject_reason FROM checked_places WHERE obs_id IS NOT NULL
