SELECT request_id, d_ut1, d_tt FROM timed_places WHERE request_id IS NOT NULL
