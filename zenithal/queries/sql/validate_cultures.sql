SELECT culture_id, status, if(status = 'ok', len(entries), NULL) AS n_entries,
       if(status = 'ok', coalesce(lines, 0), NULL)::BIGINT AS n_lines,
       if(status = 'ok', coalesce(stars, 0), NULL) AS n_star_tokens,
       if(status = 'ok', coalesce(tokens - stars, 0), NULL) AS n_other_tokens
FROM culture_documents
LEFT JOIN (SELECT culture_id, sum(len(lines)) AS lines FROM culture_entries GROUP BY ALL)
    USING (culture_id)
LEFT JOIN (SELECT culture_id, count(*) AS tokens, count(hip) AS stars FROM line_tokens GROUP BY ALL)
    USING (culture_id)
