SELECT culture_id, entry_pos, iau_abbreviation, iau_name, segment, token_pos, hip
FROM line_tokens
WHERE hip IS NOT NULL
