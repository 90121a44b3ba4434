SELECT culture_id, entry_pos, upper(iau) AS iau_abbreviation, english AS iau_name
FROM culture_entries
