SELECT least(a.hip, b.hip) AS hip_a, greatest(a.hip, b.hip) AS hip_b,
       count(DISTINCT (culture_id, iau_abbreviation, iau_name)) AS n_figures,
       count(DISTINCT culture_id) AS n_cultures, bool_or(is_standard) AS in_standard,
       max(degrees(2 * asin(list_distance([a.rx, a.ry, a.rz], [b.rx, b.ry, b.rz]) / 2)))
           AS length_degrees
FROM drawn_vertices v
JOIN sky_cultures USING (culture_id)
JOIN clean_stars a ON a.hip = v.hip
JOIN clean_stars b ON b.hip = v.next_hip AND b.hip != v.hip
GROUP BY hip_a, hip_b
