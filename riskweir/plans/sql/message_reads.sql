-- Each message once per commit that covers it, or once with nulls if none does.
SELECT m.*, commit_id, batch_id, committed_at
FROM (SELECT DISTINCT partition_id, sequence_number, enqueued_time FROM broker_messages) m
LEFT JOIN stream_commits c
       ON c.partition_id = m.partition_id AND sequence_number BETWEEN first_sequence AND last_sequence
