SELECT hip, ra_degrees, ra_degrees / 15 AS ra_hours FROM normalize_stars
