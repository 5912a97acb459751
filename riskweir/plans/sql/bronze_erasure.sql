WITH messages AS (
    SELECT partition_id, sequence_number, timezone('UTC', enqueued_time)::DATE AS ingest_date, body,
           count(*) AS rows_removed
    FROM broker_messages
    GROUP BY ALL
), tokens AS (
    -- As text, a blob shows each byte that is not plain ASCII as \xNN.
    SELECT *, unnest(regexp_extract_all(regexp_replace(body::VARCHAR, '\\x..', ' ', 'g'), '[A-Za-z0-9-]+')) AS token
    FROM messages
)
SELECT partition_id, sequence_number, min(request_id) AS request_id, ingest_date, rows_removed
FROM tokens JOIN subject_requests ON token = raw_identifier AND request_type = 'ERASE'
GROUP BY ALL
