-- Expected result of the count_by_dayofweek_hour query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT dayofweek, hour, sum(txn_count)::BIGINT AS txn_count FROM base_counts GROUP BY ALL
