-- Expected result of the count_by_year_sender query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, sender_id, txn_count FROM year_sender
