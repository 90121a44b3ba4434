SELECT culture_id, entry_pos, iau, english, len(lines)::INT AS n_lines FROM culture_entries
