SELECT transaction_id, min(enqueued_time) FILTER (amount_gbp >= 5000) OVER same_id AS flagged_at,
       max(amount_gbp) OVER same_id AS peak_amount_gbp, amount_gbp >= 5000 AS still_high_value, account_id_hash,
       counterparty_iban_hash, amount_gbp, transaction_type, event_timestamp, risk_score, risk_label
FROM (${ingest_stream})
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY flagged_at IS NOT NULL
    AND row_number() OVER (same_id ORDER BY event_timestamp DESC, partition_id DESC, sequence_number DESC) = 1
