-- Expected result of the compare_weekdays query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH hw AS (SELECT hour, ((dayofweek + 6) % 7)::INT AS weekday, txn_count FROM base_counts WHERE year = 2015), avg AS (SELECT w.weekday, w.hour, w.txn_count::DOUBLE / (52 + CASE WHEN ((w.weekday - ((dayofweek(make_date(2015, 1, 1)) + 6) % 7) + 7) % 7)
             < (CASE WHEN ((2015 % 4 = 0 AND 2015 % 100 <> 0) OR 2015 % 400 = 0) THEN 2 ELSE 1 END) THEN 1 ELSE 0 END) AS avg_count FROM hw w), a AS (SELECT hour, avg_count FROM avg WHERE weekday = 0),
b AS (SELECT hour, avg_count FROM avg WHERE weekday = 0)
SELECT coalesce(a.hour, b.hour) AS hour, coalesce(a.avg_count, 0.0) AS avg_a, coalesce(b.avg_count, 0.0) AS avg_b
FROM a FULL JOIN b ON a.hour = b.hour
