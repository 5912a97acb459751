SELECT transaction_id, iban_hash, counterparty_iban_hash,
       round(amount_gbp::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS amount_gbp, transaction_type, merchant_category,
       country_code, event_timestamp, risk_score, risk_label, enqueued_time AS sar_triggered_at, sar_status
FROM (${reviewed_cases})
WHERE sar_status = 'PENDING_NCA_REVIEW'
