-- Expected result of the hour_share_by_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH t AS (SELECT year, hour, sum(txn_count)::BIGINT AS txn_count FROM base_counts GROUP BY ALL)
SELECT year, hour, txn_count, txn_count::DOUBLE / sum(txn_count) OVER (PARTITION BY year) AS share FROM t
