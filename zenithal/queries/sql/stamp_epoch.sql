SELECT hip, ra_icrs, de_icrs, 1991.25e0 AS epoch_year FROM star_catalog
