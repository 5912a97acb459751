WITH messages AS (
    SELECT DISTINCT partition_id, sequence_number, timezone('UTC', enqueued_time)::DATE AS ingest_date,
           coalesce(publisher, '(none)') AS publisher, try(decode(body)) AS text
    FROM broker_messages
), objects AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_date, publisher) AS day_count,
           min(ingest_date) OVER (PARTITION BY publisher) AS first_day
    FROM messages
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), fields AS (
    SELECT ingest_date, publisher, day_count, first_day, unnest(json_keys(text)) AS field_name,
           unnest(json_type(text, '$$.*')) AS kind
    FROM objects
), counted AS (
    SELECT ingest_date, publisher, field_name,
           CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_kind,
           count(*) AS message_count, day_count, first_day
    FROM fields
    GROUP BY ALL
)
SELECT * EXCLUDE (day_count, first_day), message_count / day_count AS message_share,
       ingest_date > first_day
       AND ingest_date = min(ingest_date) OVER (PARTITION BY publisher, field_name, json_kind) AS is_new
FROM counted
