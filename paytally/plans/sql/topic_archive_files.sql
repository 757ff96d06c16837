SELECT ingest_time::TIMESTAMP::DATE AS file_date, translate(value, chr(10) || chr(13), '  ') AS value
FROM topic_log WHERE value IS NOT NULL
