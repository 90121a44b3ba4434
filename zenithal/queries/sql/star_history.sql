WITH decisive AS (
    SELECT * FROM star_states
    QUALIFY row_number() OVER (PARTITION BY hip, revised_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT * FROM decisive
    QUALIFY state
        IS DISTINCT FROM lag(state) OVER (PARTITION BY hip ORDER BY revised_at NULLS FIRST)
)
SELECT hip, count(state) OVER life::INT AS version_no, revised_at AS valid_from,
       lead(revised_at) OVER life AS valid_to, state.*
FROM changes
WINDOW life AS (PARTITION BY hip ORDER BY revised_at NULLS FIRST)
QUALIFY state IS NOT NULL
