-- The upserts and deletes, each with the cleaned values it leaves; null if it removes the star.
SELECT DISTINCT revision_id, hip, revised_at,
       if(change_kind = 'upsert' AND isfinite(ra_icrs) AND isfinite(de_icrs),
          {magnitude: if(isfinite(vmag), vmag, NULL),
           parallax_mas: if(isfinite(plx), plx, NULL),
           ra_mas_per_year: if(isfinite(pm_ra), pm_ra, NULL),
           dec_mas_per_year: if(isfinite(pm_de), pm_de, NULL),
           dec_degrees: de_icrs, ra_hours: ra_icrs / 15, epoch_year: 1991.25e0},
          NULL) AS state
FROM star_revisions
WHERE change_kind IN ('upsert', 'delete')
