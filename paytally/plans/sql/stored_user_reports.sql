-- Expected result of the stored_user_reports query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT coalesce(s.year, r.year) AS year, coalesce(s.sender_id, r.receiver_id) AS user_id,
       CASE WHEN s.n < 100 THEN s.n END AS sender_position, s."count" AS sent,
       CASE WHEN r.n < 100 THEN r.n END AS receiver_position, r."count" AS received
FROM (SELECT *, CASE WHEN "count" IS NOT NULL THEN row_number() OVER (PARTITION BY year ORDER BY "count" DESC NULLS LAST, sender_id) - 1 END AS n
      FROM prior_sender_counts) s
FULL JOIN (SELECT *, CASE WHEN "count" IS NOT NULL THEN row_number() OVER (PARTITION BY year ORDER BY "count" DESC NULLS LAST, receiver_id) - 1 END AS n
           FROM prior_receiver_counts) r
ON s.year = r.year AND s.sender_id = r.receiver_id
WHERE s.n < 100 OR r.n < 100
