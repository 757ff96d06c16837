-- Expected result of the count_by_year_receiver query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, receiver_id, txn_count FROM year_receiver
