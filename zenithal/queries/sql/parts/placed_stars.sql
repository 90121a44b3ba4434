-- The line of sight v and the chart position of any star on any frame; callers narrow it down.
SELECT *, sqrt(vx ** 2 + vy ** 2 + vz ** 2) AS v,
       nullif(greatest(v + vx * cx + vy * cy + vz * cz, 0), 0) AS divisor,
       -(vx * ex + vy * ey) / divisor AS x,
       (vx * nx + vy * ny + vz * nz) / divisor AS y
FROM (SELECT *, (d_tt - (epoch_year - 2000) * 365.25
                 + (rx * earth_x + ry * earth_y + rz * earth_z) / 173.1446326742) / 365.25 AS age,
             rx + mx * age - parallax * earth_x AS vx,
             ry + my * age - parallax * earth_y AS vy,
             rz + mz * age - parallax * earth_z AS vz
      FROM clean_stars JOIN chart_frames ON true)
