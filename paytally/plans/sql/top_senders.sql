-- Expected result of the top_senders query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, sender_id, txn_count, rank FROM (
    SELECT year, sender_id, txn_count, row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, sender_id)::INT AS rank
    FROM year_sender WHERE year = 2012
) WHERE rank <= 100
