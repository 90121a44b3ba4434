SELECT file_id,
       CASE WHEN count(line_no) = 0 THEN 'empty' WHEN NOT bool_or(has_header) THEN 'bad_header'
            WHEN NOT bool_or(is_good) THEN 'no_rows' ELSE 'ok' END AS status,
       count(*) FILTER (is_good) AS n_good, count(*) FILTER (is_data AND NOT is_good) AS n_bad
FROM star_exports LEFT JOIN export_lines USING (file_id)
GROUP BY file_id
