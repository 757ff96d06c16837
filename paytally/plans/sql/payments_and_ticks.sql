-- Valid payments and ticks of the raw tables, written for DuckDB.
-- A list of common table expressions; each query's SQL is placed after it.
--
-- archive_parsed: every archive line with sender_id, receiver_id, event_time
--   and reason (null for a valid payment); payments: the valid ones.
-- message_parsed: every topic message with event_time; ticks: the usable ones.
--
-- The JSON text taken is the whole line when it is valid JSON, otherwise its
-- shortest prefix ending in '}' that is valid JSON (text after the first
-- complete object is ignored).  Objects with a repeated key are refused.
-- Numbers with a fraction keep their exact digits by being read from the
-- raw text, since DuckDB reads them as doubles.
archive_json AS (
    SELECT file_path, line_no, value,
           CASE WHEN json_valid(value) THEN value
                ELSE substr(value, 1, list_filter(range(1, length(value) + 1),
                        lambda i: substr(value, i::INT, 1) = '}' AND json_valid(substr(value, 1, i::INT)))[1]::INT)
           END AS j
    FROM archive_lines
),
archive_repeated_keys AS (
    SELECT DISTINCT file_path, line_no
    FROM archive_json, json_tree(j)
    WHERE j IS NOT NULL
    GROUP BY file_path, line_no, parent, fullkey
    HAVING count(*) > 1
),
archive_fields AS (
    SELECT a.file_path, a.line_no, a.value,
           CASE WHEN r.file_path IS NULL THEN a.j END AS j
    FROM archive_json a
    LEFT JOIN archive_repeated_keys r ON a.file_path = r.file_path AND a.line_no = r.line_no
),
archive_values AS (
    SELECT file_path, line_no, value, j,
           CASE json_type(j, '$.actor.id')
               WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(j, '$.actor.id'), '^\s*[+-]?[0-9]+\s*$')
                                        THEN try_cast(trim(json_extract_string(j, '$.actor.id')) AS BIGINT) END
               WHEN 'BIGINT' THEN try_cast(json_extract(j, '$.actor.id')::VARCHAR AS BIGINT)
               WHEN 'UBIGINT' THEN try_cast(json_extract(j, '$.actor.id')::VARCHAR AS BIGINT)
               WHEN 'DOUBLE' THEN try_cast(regexp_extract(j, '"actor"\s*:\s*\{[^{}]*?"id"\s*:\s*(-?[0-9]+)', 1) AS BIGINT)
           END AS sender_id,
           CASE json_type(j, '$.transactions[0].target.id')
               WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(j, '$.transactions[0].target.id'), '^\s*[+-]?[0-9]+\s*$')
                                        THEN try_cast(trim(json_extract_string(j, '$.transactions[0].target.id')) AS BIGINT) END
               WHEN 'BIGINT' THEN try_cast(json_extract(j, '$.transactions[0].target.id')::VARCHAR AS BIGINT)
               WHEN 'UBIGINT' THEN try_cast(json_extract(j, '$.transactions[0].target.id')::VARCHAR AS BIGINT)
               WHEN 'DOUBLE' THEN try_cast(regexp_extract(j, '"transactions"\s*:\s*\[\s*\{\s*"target"\s*:\s*\{[^{}]*?"id"\s*:\s*(-?[0-9]+)', 1) AS BIGINT)
           END AS receiver_id,
           CASE WHEN json_type(j, '$.created_time') = 'VARCHAR' THEN json_extract_string(j, '$.created_time') END AS ct
    FROM archive_fields
),
archive_parsed AS (
    SELECT file_path, line_no, value, sender_id, receiver_id, event_time,
           CASE WHEN trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'blank'
                WHEN j IS NULL THEN 'not_json'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN sender_id IS NULL THEN 'bad_sender'
                WHEN receiver_id IS NULL THEN 'bad_receiver'
           END AS reason
    FROM (
        SELECT *,
               CASE WHEN regexp_matches(ct, '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}')
                         AND substr(ct, 18, 2)::INT <= 59 AND substr(ct, 1, 4)::INT >= 1
                    THEN try_strptime(substr(ct, 1, 4) || '-' || substr(ct, 6, 2) || '-' || substr(ct, 9, 2) || ' '
                                      || substr(ct, 12, 2) || ':' || substr(ct, 15, 2) || ':' || substr(ct, 18, 2),
                                      '%Y-%m-%d %H:%M:%S')
               END AS event_time
        FROM archive_values
    )
),
payments AS (
    SELECT file_path, line_no, sender_id, receiver_id, event_time
    FROM archive_parsed WHERE reason IS NULL
),
message_json AS (
    SELECT source_partition, seq, ingest_time, value,
           CASE WHEN value IS NULL THEN NULL
                WHEN json_valid(value) THEN value
                ELSE substr(value, 1, list_filter(range(1, length(value) + 1),
                        lambda i: substr(value, i::INT, 1) = '}' AND json_valid(substr(value, 1, i::INT)))[1]::INT)
           END AS j
    FROM stream_messages
),
message_repeated_keys AS (
    SELECT DISTINCT source_partition, seq
    FROM message_json, json_tree(j)
    WHERE j IS NOT NULL
    GROUP BY source_partition, seq, parent, fullkey
    HAVING count(*) > 1
),
message_parsed AS (
    SELECT source_partition, seq, ingest_time, value,
           CASE WHEN regexp_matches(ct, '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}.[0-9]{2}')
                     AND substr(ct, 18, 2)::INT <= 59 AND substr(ct, 1, 4)::INT >= 1
                THEN try_strptime(substr(ct, 1, 4) || '-' || substr(ct, 6, 2) || '-' || substr(ct, 9, 2) || ' '
                                  || substr(ct, 12, 2) || ':' || substr(ct, 15, 2) || ':' || substr(ct, 18, 2),
                                  '%Y-%m-%d %H:%M:%S')
           END AS event_time
    FROM (
        SELECT m.*,
               CASE WHEN r.seq IS NULL AND json_type(m.j, '$.created_time') = 'VARCHAR'
                    THEN json_extract_string(m.j, '$.created_time') END AS ct
        FROM message_json m
        LEFT JOIN message_repeated_keys r ON m.source_partition = r.source_partition AND m.seq = r.seq
    )
),
ticks AS (
    SELECT source_partition, seq, event_time FROM message_parsed WHERE event_time IS NOT NULL
),
base_counts AS (
    SELECT year(event_time)::INT AS year, (dayofweek(event_time))::INT AS dayofweek,
           hour(event_time)::INT AS hour, count(*)::BIGINT AS txn_count
    FROM payments GROUP BY ALL
),
year_sender AS (
    SELECT year(event_time)::INT AS year, sender_id, count(*)::BIGINT AS txn_count FROM payments GROUP BY ALL
),
year_receiver AS (
    SELECT year(event_time)::INT AS year, receiver_id, count(*)::BIGINT AS txn_count FROM payments GROUP BY ALL
),
year_user AS (
    SELECT year, user_id, sum(txn_count)::BIGINT AS txn_count FROM (
        SELECT year, sender_id AS user_id, txn_count FROM year_sender
        UNION ALL
        SELECT year, receiver_id AS user_id, txn_count FROM year_receiver
    ) GROUP BY ALL
),
hour_counter AS (
    SELECT source_partition, seq, event_time,
           row_number() OVER (PARTITION BY source_partition, run ORDER BY seq)::BIGINT AS counting
    FROM (
        SELECT *, sum(brk) OVER (PARTITION BY source_partition ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
        FROM (
            SELECT *, CASE WHEN lag(hour(event_time)) OVER (PARTITION BY source_partition ORDER BY seq)
                               IS DISTINCT FROM hour(event_time) THEN 1 ELSE 0 END AS brk
            FROM ticks
        )
    )
),
minute_counter AS (
    SELECT source_partition, seq, event_time,
           row_number() OVER (PARTITION BY source_partition, run ORDER BY seq)::BIGINT AS counting
    FROM (
        SELECT *, sum(brk) OVER (PARTITION BY source_partition ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
        FROM (
            SELECT *, CASE WHEN lag(minute(event_time)) OVER (PARTITION BY source_partition ORDER BY seq)
                               IS DISTINCT FROM minute(event_time) THEN 1 ELSE 0 END AS brk
            FROM ticks
        )
    )
),
live_hours AS (
    SELECT date_trunc('hour', event_time) AS window_start, count(*)::BIGINT AS txn_count FROM ticks GROUP BY ALL
)
