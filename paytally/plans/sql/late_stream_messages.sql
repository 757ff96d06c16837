-- Expected result of the late_stream_messages query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, seq, event_time, date_diff('second', event_time, newest)::BIGINT AS lag_seconds FROM (
    SELECT *, max(event_time) OVER (PARTITION BY source_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM ticks
) WHERE event_time < newest
