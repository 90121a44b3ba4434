SELECT table_name, id, culture_id, iau_abbreviation, vertex_order, segment, hip
FROM load_catalog_tables
WHERE table_name != 'stars'
