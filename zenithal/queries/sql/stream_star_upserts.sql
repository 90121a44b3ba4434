SELECT hip, revision_id, count(*) OVER star AS n_revisions, state IS NOT NULL AS is_present,
       state.magnitude, state.ra_hours, state.dec_degrees
FROM counted_revisions
WINDOW star AS (PARTITION BY hip)
QUALIFY row_number() OVER (star ORDER BY revised_at DESC, revision_id DESC) = 1
