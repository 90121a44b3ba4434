SELECT request_id, d_ut1, d_tt, dpsi, deps, eps, gast
FROM oriented_places
WHERE request_id IS NOT NULL
