-- Expected result of the counter_vs_window_divergence query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, date_trunc('hour', event_time) AS window_start,
       arg_max(counting, seq)::BIGINT AS last_counting, count(*)::BIGINT AS window_count
FROM hour_counter GROUP BY ALL
