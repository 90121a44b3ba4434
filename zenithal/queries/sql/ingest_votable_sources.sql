WITH landed AS (
    SELECT 'star_catalog' AS source, row_number() OVER (ORDER BY hip) AS row_no, *
    FROM star_catalog
    UNION ALL BY NAME
    SELECT 'boundary_points' AS source, row_number() OVER (ORDER BY src_pos) AS row_no, *
    FROM boundary_points),
read_back AS (
    SELECT source, row_no, hip, field_id, culture_id,
           if(isnan(COLUMNS('mag|plx|pm_|icrs|b_v')), NULL, COLUMNS('mag|plx|pm_|icrs|b_v')),
           nullif(regexp_replace(COLUMNS('_type|notes|cst'),
                                 '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g'),
                  '')
    FROM landed)
SELECT source, row_no, hip, vmag, plx, pm_ra, pm_de, ra_icrs, de_icrs, e_plx, b_v, inst_mag,
       sp_type, field_id, notes, culture_id, cst, point_type
FROM read_back
