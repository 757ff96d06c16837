-- Expected result of the stream_hour_snapshot query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH snap AS (SELECT source_partition, arg_max(event_time, seq) AS t, arg_max(counting, seq) AS counting FROM hour_counter GROUP BY source_partition)
SELECT source_partition, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS date, dayofweek(t)::INT AS dayofweek,
       hour(t)::INT AS hour, minute(t)::INT AS min, second(t)::INT AS sec, counting FROM snap
