-- Expected result of the archive_rejects_quarantine query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_path, line_no, value, reason FROM archive_parsed WHERE reason IS NOT NULL
