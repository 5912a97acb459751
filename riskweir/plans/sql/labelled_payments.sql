-- The current payments, each marked as confirmed fraud or not.
SELECT *,
       EXISTS (FROM fraud_reports r WHERE r.transaction_id = p.transaction_id AND outcome = 'CONFIRMED') AS is_fraud
FROM (${current_payments}) p
