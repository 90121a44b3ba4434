SELECT hip, s.* EXCLUDE (hip, magnitude), culture_id, iau_abbreviation, iau_name, segment
FROM filter_integer_tokens JOIN catalog_stars s USING (hip)
