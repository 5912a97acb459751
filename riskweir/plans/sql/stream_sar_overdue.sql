SELECT receipt_id, transaction_id, event_timestamp, event_timestamp + INTERVAL 60 MINUTES AS due_at, amount_gbp, risk_score
FROM (${timely_receipts}) p
WHERE risk_label = 'SAR_ELIGIBLE'
  AND NOT EXISTS (FROM sar_reviews r
                  WHERE r.transaction_id = p.transaction_id AND sar_status IN ('SUBMITTED', 'DISMISSED')
                    AND acted_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 60 MINUTES)
