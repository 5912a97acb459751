WITH triggers AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, enqueued_time) AS starts, count(*) AS messages,
           sum(coalesce(octet_length(body), 0))::BIGINT AS bytes
    FROM broker_messages
    GROUP BY 1
)
SELECT starts::DATE AS ingest_date, sum(messages)::BIGINT AS message_count, max(messages) AS peak_messages,
       first(starts ORDER BY messages DESC, starts) AS peak_at, max(bytes) AS peak_bytes,
       count(*) FILTER (WHERE messages > 10000) AS overfull_triggers
FROM triggers
GROUP BY 1
