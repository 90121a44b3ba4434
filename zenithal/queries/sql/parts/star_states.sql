-- Each star's original state and all revised ones.
SELECT * FROM counted_revisions
UNION ALL BY NAME
SELECT hip, struct_pack(magnitude, parallax_mas, ra_mas_per_year, dec_mas_per_year,
                        dec_degrees, ra_hours, epoch_year) AS state
FROM clean_stars
