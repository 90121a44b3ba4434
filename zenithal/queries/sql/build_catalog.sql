SELECT table_name, count(*) AS n_rows, count(DISTINCT k) AS n_keys,
       min(k) AS min_key, max(k) AS max_key
FROM (SELECT table_name, coalesce(id, hip) AS k FROM load_catalog_tables
      UNION ALL
      SELECT 'ephemeris', day_no FROM ephemeris)
GROUP BY table_name
