SELECT partition_id, sequence_number, broker_offset, enqueued_time, ${hashed_event_fields},
       'null_on_mandatory_field' AS failure_reason,
       CASE WHEN transaction_id IS NULL THEN 'MISSING_TRANSACTION_ID'
            WHEN amount_gbp IS NULL THEN 'MISSING_AMOUNT'
            WHEN event_timestamp IS NULL THEN 'MISSING_TIMESTAMP'
            WHEN account_id IS NULL THEN 'MISSING_ACCOUNT_ID'
            ELSE 'MISSING_TXN_TYPE' END AS failure_category,
       'PENDING' AS review_status
FROM (${parse_events})
WHERE NOT ${is_complete}
