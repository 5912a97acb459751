WITH bodies AS (
    SELECT partition_id, sequence_number, broker_offset, enqueued_time, try(decode(body)) AS text FROM broker_messages
)
SELECT * FROM (${decoded_bodies})
