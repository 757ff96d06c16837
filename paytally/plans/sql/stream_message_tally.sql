-- Expected result of the stream_message_tally query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT source_partition, count(*)::BIGINT AS messages, count(event_time)::BIGINT AS ticks,
       (count(*) - count(event_time))::BIGINT AS rejected FROM message_parsed GROUP BY source_partition
