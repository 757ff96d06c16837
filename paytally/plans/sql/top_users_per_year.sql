-- Expected result of the top_users_per_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, user_id, txn_count, rank FROM (
    SELECT year, user_id, txn_count, row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, user_id)::INT AS rank
    FROM year_user 
) WHERE rank <= 100
