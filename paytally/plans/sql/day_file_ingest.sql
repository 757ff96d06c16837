-- Expected result of the day_file_ingest query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_path, line_no, sender_id, receiver_id, event_time FROM payments
WHERE regexp_matches(file_path, '^2017_06/pay_2017_06_15-[0-9]+\.json$')
