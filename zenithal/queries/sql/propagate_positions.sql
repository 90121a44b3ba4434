SELECT obs_id, hip, vx / v AS direction_x, vy / v AS direction_y, vz / v AS direction_z
FROM placed_stars
WHERE obs_id IS NOT NULL
