-- Expected result of the count_by_year_user query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, user_id, txn_count FROM year_user
