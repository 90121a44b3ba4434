-- Requests and observations alike, with their parsed time and its days since J2000.
SELECT *,
       if(regexp_full_match(obs_time, '\d{4}-\d\d-\d\d([T ]?([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND obs_time NOT LIKE '0000%',
          try_cast(obs_time[:10] || ' ' || if(len(obs_time) = 10, '00:00:00', obs_time[-8:])
                   AS TIMESTAMP),
          NULL) AS obs_utc,
       (epoch(obs_utc) - 946728000) / 86400 AS d_utc,
       if(isfinite(dut1_s), dut1_s, 0) AS dut1,
       d_utc + dut1 / 86400 AS d_ut1,
       d_utc + 69.184e0 / 86400 AS d_tt,
       floor(d_tt)::BIGINT AS day_no,
       d_tt - day_no AS w
FROM (SELECT DISTINCT * FROM chart_requests UNION ALL BY NAME SELECT * FROM observations)
