-- The last review with a status of each message.
SELECT * FROM dead_letter_reviews
WHERE review_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, sequence_number ORDER BY reviewed_at DESC, review_id DESC) = 1
