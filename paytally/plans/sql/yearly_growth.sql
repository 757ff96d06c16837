-- Expected result of the yearly_growth query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH t AS (SELECT year, sum(txn_count)::BIGINT AS txn_count FROM base_counts GROUP BY ALL)
SELECT t.year, t.txn_count, p.txn_count AS prev_count,
       (t.txn_count - p.txn_count)::DOUBLE / p.txn_count AS growth
FROM t LEFT JOIN t p ON p.year = t.year - 1
