-- Expected result of the parse_quality_by_file query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
FROM archive_parsed GROUP BY file_path
