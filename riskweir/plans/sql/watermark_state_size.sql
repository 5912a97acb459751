WITH receipts AS (
    SELECT DISTINCT receipt_id, time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS event_minute,
           epoch_us(enqueued_time) - epoch_us(event_timestamp) AS delay,
           unnest([1, 2, 5, 10, 30, 60]) AS watermark_minutes
    FROM payments
), states AS (
    SELECT *, count(*) OVER (PARTITION BY watermark_minutes ORDER BY epoch_us(event_minute)
                             RANGE watermark_minutes::BIGINT * 60000000 PRECEDING) AS held
    FROM receipts
    WHERE delay <= watermark_minutes::BIGINT * 60000000
)
SELECT watermark_minutes, count(*) AS admitted_count, max(held) AS peak_state_rows,
       first(event_minute ORDER BY held DESC, event_minute) AS peak_at
FROM states
GROUP BY 1
