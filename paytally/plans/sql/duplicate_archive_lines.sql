-- Expected result of the duplicate_archive_lines query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT value, count(*)::BIGINT AS copies, count(DISTINCT file_path)::BIGINT AS files
FROM archive_lines GROUP BY value HAVING count(*) >= 2
