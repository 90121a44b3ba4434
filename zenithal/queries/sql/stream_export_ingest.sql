SELECT file_id, status, n_good, n_bad, count(hip) AS n_current
FROM validate_star_exports LEFT JOIN ingest_star_exports USING (file_id)
GROUP BY ALL
