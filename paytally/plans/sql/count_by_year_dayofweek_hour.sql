-- Expected result of the count_by_year_dayofweek_hour query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, dayofweek, hour, txn_count FROM base_counts
