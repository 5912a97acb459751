SELECT batch_id, (SELECT max(committed_at) FROM stream_commits c WHERE c.batch_id = r.batch_id) AS committed_at,
       min(enqueued_time) AS oldest_enqueued_time, count(DISTINCT (partition_id, sequence_number)) AS message_count,
       max(epoch_us(r.committed_at) - epoch_us(enqueued_time)) / 1e6 AS delay_seconds
FROM (${message_reads}) r
GROUP BY batch_id
HAVING delay_seconds > 120
