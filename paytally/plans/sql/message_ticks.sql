-- Expected result of the message_ticks query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, seq, event_time FROM ticks
