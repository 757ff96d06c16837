-- Expected result of the user_balance_all_users query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT year, user_id, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received FROM (
    SELECT year, sender_id AS user_id, txn_count AS sent, 0 AS received FROM year_sender
    UNION ALL SELECT year, receiver_id, 0, txn_count FROM year_receiver
) GROUP BY ALL
