-- Expected result of the live_vs_weekday_hour_average query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH hw AS (SELECT hour, ((dayofweek + 6) % 7)::INT AS weekday, txn_count FROM base_counts WHERE year = 2015), avg AS (SELECT w.weekday, w.hour, w.txn_count::DOUBLE / (52 + CASE WHEN ((w.weekday - ((dayofweek(make_date(2015, 1, 1)) + 6) % 7) + 7) % 7)
             < (CASE WHEN ((2015 % 4 = 0 AND 2015 % 100 <> 0) OR 2015 % 400 = 0) THEN 2 ELSE 1 END) THEN 1 ELSE 0 END) AS avg_count FROM hw w)
SELECT l.window_start, ((dayofweek(l.window_start) + 6) % 7)::INT AS weekday, hour(l.window_start)::INT AS hour,
       l.txn_count, a.avg_count AS hist_avg
FROM live_hours l LEFT JOIN avg a ON a.weekday = (dayofweek(l.window_start) + 6) % 7 AND a.hour = hour(l.window_start)
