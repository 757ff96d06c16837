SELECT year, term, count(*)::BIGINT, count(DISTINCT sender_id)::BIGINT, count(*) / any_value(total) FROM (
    SELECT year, sender_id, total, unnest(list_distinct(regexp_extract_all(lower(message),
        '[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS term
    FROM (
        SELECT year(event_time) AS year, p.sender_id, count(*) OVER (PARTITION BY year(event_time)) AS total,
               CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message
        FROM payments p JOIN archive_json USING (file_path, line_no)
    )
) GROUP BY ALL
