WITH events AS (FROM payments)
SELECT receipt_id, transaction_id, risk_high_value, risk_international, risk_merchant_category, risk_geo_mismatch,
       risk_round_amount, risk_score, risk_label
FROM (${scored_events})
