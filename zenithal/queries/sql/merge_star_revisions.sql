SELECT hip, state.*, revision_id
FROM star_states
QUALIFY row_number() OVER (PARTITION BY hip ORDER BY revised_at DESC NULLS LAST, revision_id DESC)
    = 1 AND state IS NOT NULL
