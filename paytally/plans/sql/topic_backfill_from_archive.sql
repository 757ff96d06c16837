-- Expected result of the topic_backfill_from_archive query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH day AS (
    SELECT a.file_path, a.line_no, a.value, p.event_time
    FROM archive_lines a JOIN (
        SELECT file_path, line_no, event_time FROM archive_parsed
    ) p ON a.file_path = p.file_path AND a.line_no = p.line_no
    WHERE regexp_matches(a.file_path, '^2017_06/pay_2017_06_15-[0-9]+\.json$')
)
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, file_path, line_no)::BIGINT AS ord, value FROM day
