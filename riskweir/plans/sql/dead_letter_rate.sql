WITH traffic AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, enqueued_time) AS minute_start,
           count(DISTINCT (partition_id, sequence_number)) AS message_count
    FROM broker_messages
    GROUP BY 1
), failures AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, enqueued_time) AS minute_start, failure_category,
           count(DISTINCT (partition_id, sequence_number)) AS dead_letter_count
    FROM (${dead_letter_stream})
    GROUP BY 1, 2
)
SELECT *, 100 * dead_letter_count / message_count AS dead_letter_pct FROM failures JOIN traffic USING (minute_start)
