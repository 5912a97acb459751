SELECT partition_id, sequence_number, broker_offset, enqueued_time, publisher,
       timezone('UTC', enqueued_time)::DATE AS ingest_date, octet_length(body) AS body_bytes, sha256(body) AS body_sha256
FROM broker_messages
