SELECT culture_id, entry_pos, segment, token_pos, hip IS NOT NULL AS is_star FROM line_tokens
