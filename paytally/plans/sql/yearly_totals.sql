-- Expected result of the yearly_totals query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, sum(txn_count)::BIGINT AS txn_count FROM base_counts WHERE year < 2017 GROUP BY ALL
