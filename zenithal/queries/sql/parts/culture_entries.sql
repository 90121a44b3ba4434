-- The entries of the sound documents.
SELECT culture_id, entry_pos, e ->> 'iau' AS iau, e ->> '$.common_name.english' AS english,
       json_extract(e, '$.lines[*]') AS lines
FROM (SELECT culture_id, unnest(entries) AS e, unnest(range(len(entries)))::INT AS entry_pos
      FROM culture_documents WHERE status = 'ok')
