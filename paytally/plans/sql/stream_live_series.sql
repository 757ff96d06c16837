-- Expected result of the stream_live_series query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, seq,
       (hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time))::BIGINT AS x, counting AS y,
       '{"x": [' || (hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time))::VARCHAR || '], "y": [' || counting::VARCHAR || ']}' AS point
FROM hour_counter
