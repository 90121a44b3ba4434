SELECT obs_id, hip, d_tt - (epoch_year - 2000) * 365.25 AS days_since_epoch
FROM placed_stars
WHERE obs_id IS NOT NULL
