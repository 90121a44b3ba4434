SELECT obs_id, hip, (degrees(atan2(vy, vx)) + 360) % 360 AS ra_degrees,
       degrees(atan2(vz, sqrt(vx * vx + vy * vy))) AS dec_degrees
FROM placed_stars
WHERE obs_id IS NOT NULL
