WITH dates AS (
    SELECT timezone('UTC', enqueued_time)::DATE AS ingest_date, count(*) AS rows_before,
           sum(coalesce(octet_length(body), 0))::BIGINT AS body_bytes
    FROM broker_messages
    GROUP BY 1
)
SELECT *, max(ingest_date) OVER () - ingest_date > 90 AS expired,
       CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM dates
