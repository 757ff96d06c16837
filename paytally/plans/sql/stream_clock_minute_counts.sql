-- Expected result of the stream_clock_minute_counts query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT date_trunc('minute', event_time) AS window_start, count(*)::BIGINT AS txn_count FROM ticks GROUP BY ALL
