WITH hours AS (
    SELECT coalesce(publisher, '(none)') AS publisher, time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour_start,
           count(*) AS message_count, count(*) FILTER (outcome <> 'VALID') AS dead_letter_count,
           count(*) FILTER (outcome = 'RESCUED') AS rescuable_count
    FROM (SELECT DISTINCT partition_id, sequence_number, outcome FROM (${parse_lenient}))
    JOIN (SELECT DISTINCT * FROM broker_messages) USING (partition_id, sequence_number)
    GROUP BY 1, 2
), shares AS (
    SELECT *, dead_letter_count / message_count AS dead_letter_share,
           (SELECT coalesce(sum(o.dead_letter_count) / sum(o.message_count), 0) FROM hours o
            WHERE o.publisher = h.publisher AND o.hour_start <> h.hour_start) AS usual_share
    FROM hours h
    WHERE dead_letter_count >= 5
)
SELECT * FROM shares WHERE dead_letter_share >= 3 * usual_share
