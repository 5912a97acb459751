SELECT receipt_id, 'NON_FINITE_AMOUNT' AS violation, transaction_id FROM payments WHERE NOT isfinite(amount_gbp)
UNION
SELECT receipt_id, 'NON_POSITIVE_AMOUNT', transaction_id FROM payments WHERE isfinite(amount_gbp) AND amount_gbp <= 0
UNION
SELECT receipt_id, 'UNKNOWN_TXN_TYPE', transaction_id FROM payments
WHERE transaction_type NOT IN ('CARD', 'BACS', 'CHAPS', 'FPS')
UNION
SELECT receipt_id, 'NON_GBP_CURRENCY', transaction_id FROM payments WHERE currency <> 'GBP'
