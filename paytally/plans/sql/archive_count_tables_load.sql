-- Expected result of the archive_count_tables_load query for DuckDB, placed after the common
-- expressions of payments_and_ticks.sql.
SELECT 'year_dayofweek_hour' AS table_name, count(*)::BIGINT AS rows, sum(txn_count)::BIGINT AS txn_total FROM base_counts
UNION ALL SELECT 'dayofweek_hour', count(*), sum(txn_count)::BIGINT FROM (SELECT dayofweek, hour, sum(txn_count) AS txn_count FROM base_counts GROUP BY ALL)
UNION ALL SELECT 'hour', count(*), sum(txn_count)::BIGINT FROM (SELECT hour, sum(txn_count) AS txn_count FROM base_counts GROUP BY ALL)
UNION ALL SELECT 'year_sender', count(*), sum(txn_count)::BIGINT FROM year_sender
UNION ALL SELECT 'year_receiver', count(*), sum(txn_count)::BIGINT FROM year_receiver
UNION ALL SELECT 'year_user', count(*), sum(txn_count)::BIGINT FROM year_user
