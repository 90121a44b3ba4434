WITH leaps AS (
    SELECT make_date(unnest([1973, 1974, 1975, 1976, 1977, 1978, 1979, 1980, 1988, 1990, 1991,
                             1996, 1999, 2006, 2009, 2017]), 1, 1) AS midnight
    UNION ALL
    SELECT make_date(unnest([1972, 1981, 1982, 1983, 1985, 1992, 1993, 1994, 1997, 2012, 2015]),
                     7, 1)),
wanted AS (
    SELECT request_id, body, tt_minus_utc, d_utc + tt_minus_utc / 86400 AS d_tt
    FROM (SELECT request_id, d_utc,
                 42.184e0 + (SELECT count(*) FROM leaps WHERE midnight <= obs_utc) AS tt_minus_utc
          FROM timed_places
          WHERE request_id IS NOT NULL AND obs_utc IS NOT NULL),
         (SELECT DISTINCT body FROM ephemeris)),
nearest AS (
    SELECT *
    FROM wanted JOIN samples USING (body)
    WHERE abs(day_no - d_tt) <= 10
    QUALIFY row_number() OVER (PARTITION BY request_id, body
                               ORDER BY abs(day_no - d_tt), day_no) <= 8),
weighed AS (
    SELECT a.*, product((a.d_tt - b.day_no) / (a.day_no - b.day_no)) AS weight
    FROM nearest a JOIN nearest b USING (request_id, body)
    WHERE a.day_no != b.day_no
    GROUP BY ALL),
placed AS (
    SELECT request_id, body,
           sum(weight * x_au) AS x_au, sum(weight * y_au) AS y_au, sum(weight * z_au) AS z_au
    FROM weighed
    GROUP BY request_id, body, d_tt
    HAVING count(*) = 8 AND d_tt BETWEEN min(day_no) AND max(day_no))
SELECT * FROM wanted LEFT JOIN placed USING (request_id, body)
