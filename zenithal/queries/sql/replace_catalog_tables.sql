SELECT * FROM build_catalog
