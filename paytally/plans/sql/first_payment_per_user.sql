-- Expected result of the first_payment_per_user query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT user_id, min(event_time) AS first_time, CAST(year(min(event_time)) AS INTEGER) AS join_year
FROM (SELECT sender_id AS user_id, event_time FROM payments UNION ALL SELECT receiver_id, event_time FROM payments)
GROUP BY user_id
