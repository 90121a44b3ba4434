-- Every token of every line, with `hip` if it is a star number.
SELECT *, if(json_type(token) IN ('BIGINT', 'UBIGINT'), try_cast(token AS BIGINT), NULL) AS hip
FROM (SELECT * EXCLUDE (line), unnest(json_extract(line, '$[*]')) AS token,
             unnest(range(json_array_length(line)::INT))::INT AS token_pos
      FROM (SELECT culture_id, entry_pos, upper(iau) AS iau_abbreviation, english AS iau_name,
                   unnest(lines) AS line, unnest(range(len(lines)))::INT AS segment
            FROM culture_entries))
