-- Expected result of the top_receivers query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, receiver_id, txn_count, rank FROM (
    SELECT year, receiver_id, txn_count, row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, receiver_id)::INT AS rank
    FROM year_receiver WHERE year = 2012
) WHERE rank <= 100
