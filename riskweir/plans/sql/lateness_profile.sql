WITH delays AS (
    SELECT transaction_type, epoch_us(enqueued_time) - epoch_us(event_timestamp) AS delay,
           unnest([1, 2, 5, 10, 30, 60]) AS watermark_minutes
    FROM (SELECT DISTINCT * FROM payments)
    WHERE event_timestamp IS NOT NULL AND transaction_type IS NOT NULL
)
SELECT transaction_type, watermark_minutes, count(*) AS event_count,
       count(*) FILTER (delay <= watermark_minutes::BIGINT * 60000000) AS covered_count,
       100 * covered_count / event_count AS covered_pct, count(*) FILTER (delay < 0) AS early_count
FROM delays
GROUP BY 1, 2
