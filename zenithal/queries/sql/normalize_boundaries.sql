SELECT * EXCLUDE (ra_icrs) FROM ring_points
