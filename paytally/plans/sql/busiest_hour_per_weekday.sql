-- Expected result of the busiest_hour_per_weekday query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH t AS (SELECT dayofweek, hour, sum(txn_count)::BIGINT AS txn_count FROM base_counts GROUP BY ALL)
SELECT dayofweek, hour, txn_count FROM (
    SELECT *, row_number() OVER (PARTITION BY dayofweek ORDER BY txn_count DESC, hour) AS rn FROM t
) WHERE rn = 1
