WITH early_decisions AS (
    SELECT transaction_id, arg_max(sar_status, (acted_at, action_id)) AS decision
    FROM sar_reviews
    WHERE sar_status IS NOT NULL AND acted_at < '2025-04-01 00:00:00Z'
    GROUP BY 1
)
SELECT transaction_id, iban_hash, counterparty_iban_hash, amount_gbp, transaction_type, merchant_category,
       country_code, event_timestamp, risk_score, risk_label,
       coalesce(CASE WHEN enqueued_time < '2025-04-01 00:00:00Z' THEN decision END, 'PENDING_NCA_REVIEW') AS sar_status
FROM (${current_payments}) LEFT JOIN early_decisions USING (transaction_id)
WHERE risk_label = 'SAR_ELIGIBLE'
