-- Expected result of the stream_clock_hour_counts query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT window_start, txn_count FROM live_hours
