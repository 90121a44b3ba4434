SELECT obs_id, src_pos, -cos(b) * sin(a) / divisor AS x,
       (cos(b0) * sin(b) - sin(b0) * cos(b) * cos(a)) / divisor AS y
FROM (SELECT *, radians(ra_icrs) - a0 AS a, radians(dec_degrees) AS b,
             nullif(greatest(1 + sin(b0) * sin(b) + cos(b0) * cos(b) * cos(a), 0), 0) AS divisor
      FROM ring_points JOIN chart_frames USING (culture_id) WHERE obs_id IS NOT NULL)
