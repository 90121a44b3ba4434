-- Each document's entries and status.
SELECT culture_id, json_extract(doc, '$.constellations[*]') AS entries,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc, '$.constellations') IS DISTINCT FROM 'ARRAY'
                THEN 'no_constellations'
            WHEN len([e FOR e IN entries IF json_type(e, '$.iau') = 'VARCHAR'
                      AND json_type(e, '$.common_name.english') = 'VARCHAR']) < len(entries)
                THEN 'bad_label'
            WHEN len([e FOR e IN entries IF json_type(e, '$.lines') = 'ARRAY'
                      AND list_has_all(['ARRAY'], json_type(e, '$.lines[*]'))]) < len(entries)
                THEN 'bad_lines'
            ELSE 'ok' END AS status
FROM (SELECT culture_id, try_cast(doc_json AS JSON) AS doc FROM sky_cultures)
