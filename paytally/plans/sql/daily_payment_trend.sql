-- Expected result of the daily_payment_trend query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT d AS date, n AS txn_count,
       (SELECT count(*) FROM payments WHERE CAST(event_time AS DATE) BETWEEN d - 6 AND d) / 7 AS avg_7_days
FROM (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM payments GROUP BY d)
