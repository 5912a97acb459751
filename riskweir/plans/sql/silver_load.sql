SELECT transaction_id, account_id_hash, iban_hash, counterparty_iban_hash, amount_gbp, currency, transaction_type,
       merchant_category, country_code, event_timestamp, device_id, ip_country, is_international, receipt_id,
       enqueued_time, risk_score, risk_label
FROM (${current_payments})
