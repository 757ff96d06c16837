-- Expected result of the archive_lateness_by_day query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_date, date_diff('day', CAST(event_time AS DATE), file_date) AS days_late, count(*) AS txn_count
FROM (SELECT event_time, CAST(try_strptime(substr(file_path, 13, 10), '%Y_%m_%d') AS DATE) AS file_date FROM payments
      WHERE regexp_full_match(file_path, '[0-9]{4}_[0-9]{2}/pay_[0-9]{4}_[0-9]{2}_[0-9]{2}-[0-9]+\.json')
        AND substr(file_path, 1, 7) = substr(file_path, 13, 7))
WHERE file_date IS NOT NULL
GROUP BY ALL
