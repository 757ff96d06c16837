-- Expected result of the payment_time_parts query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT file_path, line_no, year(event_time)::INT AS year, month(event_time)::INT AS month,
       day(event_time)::INT AS date, dayofweek(event_time)::INT AS dayofweek, ((dayofweek(event_time) + 6) % 7)::INT AS weekday,
       hour(event_time)::INT AS hour, minute(event_time)::INT AS minute, second(event_time)::INT AS second,
       (hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time))::BIGINT AS secs_since_midnight,
       date_diff('second', TIMESTAMP '2011-01-01 00:00:00', event_time)::BIGINT AS secs_since_origin
FROM payments
