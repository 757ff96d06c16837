-- Expected result of the topic_wide_run_counter query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH t AS (
    SELECT source_partition, seq, ingest_time, event_time,
           row_number() OVER (ORDER BY ingest_time, source_partition, seq) AS arrival
    FROM message_parsed WHERE event_time IS NOT NULL
), b AS (SELECT *, CASE WHEN lag(hour(event_time)) OVER (ORDER BY arrival) IS DISTINCT FROM hour(event_time) THEN 1 ELSE 0 END AS brk FROM t),
r AS (SELECT *, sum(brk) OVER (ORDER BY arrival ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT arrival::BIGINT AS arrival, source_partition, seq, event_time,
       row_number() OVER (PARTITION BY run ORDER BY arrival)::BIGINT AS counting FROM r
