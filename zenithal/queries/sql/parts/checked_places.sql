-- Times and places with Earth's position and the reason to reject them, if any.
SELECT p.*,
       (1 - w) * a.x_au + w * b.x_au AS earth_x,
       (1 - w) * a.y_au + w * b.y_au AS earth_y,
       (1 - w) * a.z_au + w * b.z_au AS earth_z,
       CASE WHEN obs_utc IS NULL THEN 'bad_time'
            WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'bad_latitude'
            WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'bad_longitude'
            WHEN earth_x IS NULL THEN 'no_ephemeris' END AS reject_reason
FROM timed_places p
LEFT JOIN samples a ON a.body = 'earth' AND a.day_no = p.day_no
LEFT JOIN samples b ON b.body = 'earth' AND b.day_no = p.day_no + 1
