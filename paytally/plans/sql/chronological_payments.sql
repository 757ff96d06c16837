-- Expected result of the chronological_payments query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT row_number() OVER (ORDER BY event_time, file_path, line_no)::BIGINT AS ord,
       file_path, line_no, sender_id, receiver_id, event_time FROM payments
