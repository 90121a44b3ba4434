SELECT * FROM star_catalog
