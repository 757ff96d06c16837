SELECT sender_id, count(*)::BIGINT, max(event_time), median(gap)::DOUBLE, max(gap)::BIGINT,
       date_diff('second', max(event_time), (SELECT max(event_time) FROM payments))::BIGINT
FROM (
    SELECT *, date_diff('second', lag(event_time) OVER (PARTITION BY sender_id ORDER BY event_time), event_time) AS gap
    FROM (SELECT DISTINCT sender_id, event_time FROM payments)
) GROUP BY sender_id
