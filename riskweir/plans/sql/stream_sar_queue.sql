SELECT transaction_id, iban_hash, counterparty_iban_hash, amount_gbp, transaction_type, merchant_category,
       country_code, event_timestamp, risk_score, risk_label, 'PENDING_NCA_REVIEW' AS sar_status, partition_id,
       sequence_number
FROM (${ingest_stream})
WHERE risk_label = 'SAR_ELIGIBLE'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, partition_id, sequence_number) = 1
