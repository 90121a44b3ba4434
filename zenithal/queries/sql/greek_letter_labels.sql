SELECT culture_id, iau_abbreviation, iau_name, star_rank, hip,
       'αβγδεζηθικλμνξοπρστυφχψω'[star_rank] || ' ' || iau_abbreviation AS star_label
FROM (SELECT *, row_number() OVER (PARTITION BY culture_id, iau_abbreviation, iau_name
                                   ORDER BY magnitude, hip)::INT AS star_rank
      FROM figure_stars JOIN clean_stars USING (hip) WHERE magnitude IS NOT NULL)
WHERE star_rank <= 24
