-- Expected result of the run_count_history_hour query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, seq, event_time, counting FROM hour_counter
