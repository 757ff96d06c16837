-- Expected result of the stream_batch_reconciliation query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH a AS (SELECT date_trunc('hour', event_time) AS window_start, count(*)::BIGINT AS n FROM payments GROUP BY ALL)
SELECT l.window_start, l.txn_count AS stream_count, coalesce(a.n, 0)::BIGINT AS archive_count
FROM live_hours l LEFT JOIN a ON a.window_start = l.window_start
