SELECT hip,
       if(isfinite(vmag), vmag, NULL) AS magnitude,
       if(isfinite(plx), plx, NULL) AS parallax_mas,
       if(isfinite(pm_ra), pm_ra, NULL) AS ra_mas_per_year,
       if(isfinite(pm_de), pm_de, NULL) AS dec_mas_per_year,
       if(isfinite(ra_icrs), ra_icrs, NULL) AS ra_degrees,
       if(isfinite(de_icrs), de_icrs, NULL) AS dec_degrees
FROM star_catalog
