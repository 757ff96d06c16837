-- Expected result of the count_by_hour_sender query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT hour(event_time)::INT AS hour, sender_id, count(*)::BIGINT AS txn_count
FROM payments WHERE year(event_time) = 2015 GROUP BY ALL
