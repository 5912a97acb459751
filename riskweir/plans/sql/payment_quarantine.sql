SELECT receipt_id, ${hashed_event_fields}, enqueued_time,
       CASE WHEN transaction_id IS NULL THEN 'MISSING_TRANSACTION_ID'
            WHEN amount_gbp IS NULL THEN 'MISSING_AMOUNT'
            WHEN event_timestamp IS NULL THEN 'MISSING_TIMESTAMP'
            WHEN account_id IS NULL THEN 'MISSING_ACCOUNT_ID'
            WHEN transaction_type IS NULL THEN 'MISSING_TXN_TYPE'
            ELSE 'NON_FINITE_AMOUNT' END AS quarantine_reason
FROM payments
WHERE NOT (${is_complete} AND isfinite(amount_gbp))
