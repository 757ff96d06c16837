-- Expected result of the hour_weekday_profile query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH hw AS (SELECT hour, ((dayofweek + 6) % 7)::INT AS weekday, txn_count FROM base_counts WHERE year = 2015)
SELECT hour, weekday, txn_count FROM hw
