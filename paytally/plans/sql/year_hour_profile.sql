-- Expected result of the year_hour_profile query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, hour, sum(txn_count)::BIGINT AS txn_count FROM base_counts GROUP BY ALL
