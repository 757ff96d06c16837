-- Expected result of the top_overlap_pct query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
WITH s AS (SELECT year, sender_id, txn_count, rank FROM (
    SELECT year, sender_id, txn_count, row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, sender_id)::INT AS rank
    FROM year_sender 
) WHERE rank <= 100), r AS (SELECT year, receiver_id, txn_count, rank FROM (
    SELECT year, receiver_id, txn_count, row_number() OVER (PARTITION BY year ORDER BY txn_count DESC, receiver_id)::INT AS rank
    FROM year_receiver 
) WHERE rank <= 100), ub AS (SELECT s.year, s.sender_id AS user_id, s.txn_count AS sent, r.txn_count AS received FROM s JOIN r ON s.year = r.year AND s.sender_id = r.receiver_id)
SELECT y.year, coalesce(o.n, 0)::BIGINT AS overlap, (coalesce(o.n, 0) * 100.0 / 100)::DOUBLE AS overlap_pct
FROM (SELECT DISTINCT year FROM year_sender) y LEFT JOIN (SELECT year, count(*) AS n FROM ub GROUP BY year) o ON o.year = y.year
