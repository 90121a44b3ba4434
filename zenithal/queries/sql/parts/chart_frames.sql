-- The site turned step by step into the centre c, and the chart's east e and north n.
WITH spun AS (
    SELECT *, radians(longitude + gast) AS spin, radians((eps + deps) / 3600) AS tilt,
           cos(geocentric) * cos(spin) AS x1,
           cos(geocentric) * sin(spin) * cos(tilt) + sin(geocentric) * sin(tilt) AS y1,
           sin(geocentric) * cos(tilt) - cos(geocentric) * sin(spin) * sin(tilt) AS z1
    FROM oriented_places
), unnutated AS (
    SELECT *, radians(dpsi / 3600) AS nod, radians(eps / 3600) AS mean_tilt,
           x1 * cos(nod) + y1 * sin(nod) AS x2,
           (y1 * cos(nod) - x1 * sin(nod)) * cos(mean_tilt) - z1 * sin(mean_tilt) AS y2,
           (y1 * cos(nod) - x1 * sin(nod)) * sin(mean_tilt) + z1 * cos(mean_tilt) AS z2
    FROM spun
), unprecessed AS (
    SELECT *, radians(zed / 3600) AS swing, radians(theta / 3600) AS lean,
           (x2 * cos(swing) + y2 * sin(swing)) * cos(lean) + z2 * sin(lean) AS x3,
           y2 * cos(swing) - x2 * sin(swing) AS y3,
           z2 * cos(lean) - (x2 * cos(swing) + y2 * sin(swing)) * sin(lean) AS z3
    FROM unnutated
)
SELECT *, atan2(y3, x3) - radians(zeta / 3600) AS a0, atan2(z3, sqrt(x3 ** 2 + y3 ** 2)) AS b0,
       fmod(degrees(a0), 360) AS centre_ra, degrees(b0) AS centre_dec,
       cos(b0) * cos(a0) AS cx, cos(b0) * sin(a0) AS cy, sin(b0) AS cz,
       -sin(a0) AS ex, cos(a0) AS ey,
       -sin(b0) * cos(a0) AS nx, -sin(b0) * sin(a0) AS ny, cos(b0) AS nz
FROM unprecessed
