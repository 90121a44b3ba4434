-- The ephemeris samples that are finite.
SELECT * FROM ephemeris WHERE isfinite(x_au) AND isfinite(y_au) AND isfinite(z_au)
