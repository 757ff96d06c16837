-- Expected result of the stored_time_counts_drift query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT coalesce(p.year, b.year) AS year, coalesce(p.dayofweek, b.dayofweek) AS dayofweek, coalesce(p.hour, b.hour) AS hour,
       p.year IS NOT NULL AS is_stored, p."count" AS stored_count, coalesce(b.txn_count, 0) AS fresh_count
FROM prior_time_counts p FULL JOIN base_counts b ON p.year = b.year AND p.dayofweek = b.dayofweek AND p.hour = b.hour
WHERE p."count" IS DISTINCT FROM coalesce(b.txn_count, 0)
