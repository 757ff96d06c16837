-- Expected result of the replay_day_hour_counter query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH t AS (
    SELECT a.file_path, a.line_no, a.event_time,
           row_number() OVER (ORDER BY a.file_path, a.line_no DESC) AS pos
    FROM archive_parsed a
    WHERE regexp_matches(a.file_path, '^2017_06/pay_2017_06_15-[0-9]+\.json$')
      AND a.event_time IS NOT NULL AND a.reason IS DISTINCT FROM 'not_json'
), b AS (
    SELECT *, CASE WHEN lag(hour(event_time)) OVER (ORDER BY pos) IS DISTINCT FROM hour(event_time) THEN 1 ELSE 0 END AS brk FROM t
), r AS (SELECT *, sum(brk) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT file_path, line_no, event_time, row_number() OVER (PARTITION BY run ORDER BY pos)::BIGINT AS counting FROM r
