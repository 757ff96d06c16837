-- Expected result of the slice_by_hour query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH hw AS (SELECT hour, ((dayofweek + 6) % 7)::INT AS weekday, txn_count FROM base_counts WHERE year = 2015)
SELECT weekday, CASE weekday WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday' WHEN 3 THEN 'Thursday'
                    WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' ELSE 'Sunday' END AS label, txn_count FROM hw WHERE hour = 0
