-- Expected result of the self_payments_per_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year(event_time)::INT AS year, count(*)::BIGINT AS txn_count
FROM payments WHERE sender_id = receiver_id GROUP BY ALL
