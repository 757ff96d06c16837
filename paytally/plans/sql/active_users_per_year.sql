-- Expected result of the active_users_per_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT u.year, coalesce(s.n, 0)::BIGINT AS senders, coalesce(r.n, 0)::BIGINT AS receivers, u.n::BIGINT AS users
FROM (SELECT year, count(*) AS n FROM year_user GROUP BY year) u
LEFT JOIN (SELECT year, count(*) AS n FROM year_sender GROUP BY year) s ON s.year = u.year
LEFT JOIN (SELECT year, count(*) AS n FROM year_receiver GROUP BY year) r ON r.year = u.year
