-- Expected result of the sender_receiver_pairs_per_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT y AS year, sum(n) AS txn_count, count(*) AS pairs, count(*) FILTER (n > 1) AS repeated_pairs,
       coalesce(sum(n) FILTER (n > 1), 0) / sum(n) AS repeated_share
FROM (SELECT year(event_time) AS y, count(*) AS n FROM payments GROUP BY y, sender_id, receiver_id)
GROUP BY y
