-- Accepted times and places with Earth's orientation in arcseconds, and `gast` in degrees.
SELECT *, d_tt / 36525 AS t,
       radians(125.04452e0 - 1934.136261e0 * t) AS node,
       2 * radians(280.4665e0 + 36000.7698e0 * t) AS sun2,
       2 * radians(218.3165e0 + 481267.8813e0 * t) AS moon2,
       -17.20 * sin(node) - 1.32 * sin(sun2) - 0.23 * sin(moon2) + 0.21 * sin(2 * node) AS dpsi,
       9.20 * cos(node) + 0.57 * cos(sun2) + 0.10 * cos(moon2) - 0.09 * cos(2 * node) AS deps,
       84381.406 - 46.836769 * t AS eps,
       fmod(360 * (0.7790572732640e0 + 1.00273781191135448e0 * d_ut1)
            + (0.014506 + 4612.156534 * t + 1.3915817 * t ** 2 + dpsi * cos(radians(eps / 3600)))
              / 3600, 360) AS gast,
       2.650545 + 2306.083227 * t + 0.2988499 * t ** 2 + 0.01801828 * t ** 3 AS zeta,
       -2.650545 + 2306.077181 * t + 1.0927348 * t ** 2 + 0.01826837 * t ** 3 AS zed,
       2004.191903 * t - 0.4294934 * t ** 2 - 0.04182264 * t ** 3 AS theta,
       atan((1 - 1 / 298.257223563e0) ** 2 * tan(radians(latitude))) AS geocentric
FROM checked_places
WHERE reject_reason IS NULL
