-- Expected result of the payments_ingest query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_path, line_no, sender_id, receiver_id, event_time FROM payments
