SELECT transaction_id, receipt_id, sha256(account_id || 'demo-salt') AS account_id_hash, amount_gbp, transaction_type,
       event_timestamp, enqueued_time
FROM payments
WHERE ${is_complete}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, receipt_id) = 1
