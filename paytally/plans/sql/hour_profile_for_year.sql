-- Expected result of the hour_profile_for_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT hour, sum(txn_count)::BIGINT AS txn_count FROM base_counts WHERE year = 2015 GROUP BY ALL
