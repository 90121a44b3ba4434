-- The header and the data lines of each export, split into fields.
WITH content AS (
    SELECT *, first_value(line) OVER file AS header, first_value(line_no) OVER file AS header_no
    FROM (SELECT file_id, landed_at, unnest(lines) AS line, unnest(range(len(lines))) + 1 AS line_no
          FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM star_exports))
    WHERE line != '' AND line[1] != '#'
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
), split AS (
    SELECT *, if(contains(header, chr(9)), chr(9), ',') AS separator,
           [trim(f, ' ') FOR f IN string_split(header, separator)] AS headings,
           [trim(f, ' ') FOR f IN string_split(line, separator)] AS fields,
           ['HIP', 'Vmag', 'Plx', 'pmRA', 'pmDE', '_RA.icrs', '_DE.icrs'] AS needed
    FROM content
), picked AS (
    SELECT *, [fields[list_position(headings, h)] FOR h IN needed] AS texts,
           list_sort([h FOR h IN headings IF h IN needed]) = list_sort(needed) AS has_header
    FROM split
)
SELECT file_id, landed_at, line_no, has_header, texts,
       has_header AND line_no > header_no AS is_data,
       is_data AND len(fields) = len(headings) AND regexp_full_match(texts[1], '\d{1,18}')
           AND list_bool_and([regexp_full_match(t, '([+-]?\d+(\.\d+)?)?') FOR t IN texts[2:]])
           AS is_good
FROM picked
