-- Expected result of the stream_live_vs_dayofweek_hour_history query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH h AS (SELECT dayofweek, hour, sum(txn_count)::BIGINT AS n FROM base_counts GROUP BY ALL)
SELECT l.window_start, dayofweek(l.window_start)::INT AS dayofweek, hour(l.window_start)::INT AS hour, l.txn_count, h.n AS hist_count
FROM live_hours l LEFT JOIN h ON h.dayofweek = dayofweek(l.window_start) AND h.hour = hour(l.window_start)
