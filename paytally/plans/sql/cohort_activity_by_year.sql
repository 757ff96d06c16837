-- Expected result of the cohort_activity_by_year query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT join_year, year, count(*) AS users, CAST(sum(txn_count) AS BIGINT) AS txn_count, count(*) / any_value(cohort) AS active_share
FROM year_user
JOIN (SELECT user_id, join_year, count(*) OVER (PARTITION BY join_year) AS cohort
      FROM (SELECT user_id, min(year) AS join_year FROM year_user GROUP BY user_id)) USING (user_id)
GROUP BY join_year, year
