SELECT transaction_id, failure_category, letter.review_status, enqueued_time AS captured_at
FROM (${dead_letter_stream}) letter
LEFT JOIN (${dead_letter_decisions}) decision USING (partition_id, sequence_number)
WHERE coalesce(decision.review_status, 'PENDING') = 'PENDING'
