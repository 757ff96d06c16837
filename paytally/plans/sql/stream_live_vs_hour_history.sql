-- Expected result of the stream_live_vs_hour_history query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH h AS (SELECT hour, sum(txn_count)::BIGINT AS n FROM base_counts GROUP BY ALL)
SELECT l.window_start, hour(l.window_start)::INT AS hour, l.txn_count, h.n AS hist_count
FROM live_hours l LEFT JOIN h ON h.hour = hour(l.window_start)
