-- Expected result of the union_roles query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, sender_id AS user_id, txn_count FROM year_sender
UNION ALL SELECT year, receiver_id AS user_id, txn_count FROM year_receiver
