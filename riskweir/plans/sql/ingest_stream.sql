WITH events AS (SELECT * FROM (${parse_events}) WHERE ${is_complete})
SELECT partition_id, sequence_number, broker_offset, enqueued_time, ${hashed_event_fields}, risk_score, risk_label
FROM (${scored_events})
