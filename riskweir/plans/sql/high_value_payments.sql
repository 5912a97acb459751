SELECT transaction_id, account_id_hash, counterparty_iban_hash, amount_gbp, transaction_type, event_timestamp,
       risk_score, risk_label
FROM (${current_payments})
WHERE amount_gbp >= 5000
