-- Expected result of the top_hour_senders query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH hs AS (SELECT hour(event_time)::INT AS hour, sender_id, count(*)::BIGINT AS txn_count
FROM payments WHERE year(event_time) = 2015 GROUP BY ALL)
SELECT hour, sender_id, txn_count, rank FROM (
    SELECT *, row_number() OVER (ORDER BY txn_count DESC, hour, sender_id)::INT AS rank FROM hs
) WHERE rank <= 30
