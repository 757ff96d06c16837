-- Expected result of the stored_time_reports query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT 'year' AS report, year, year AS x, sum("count") AS txn_count FROM prior_time_counts WHERE year < 2017 GROUP BY year
UNION ALL
SELECT 'year_hour', year, hour, sum("count") FROM prior_time_counts GROUP BY year, hour
UNION ALL
SELECT 'year_dayofweek', year, dayofweek, sum("count") FROM prior_time_counts GROUP BY year, dayofweek
