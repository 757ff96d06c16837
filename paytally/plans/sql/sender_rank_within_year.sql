-- Expected result of the sender_rank_within_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, sender_id, txn_count,
       (row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, sender_id) - 1)::INT AS position FROM year_sender
