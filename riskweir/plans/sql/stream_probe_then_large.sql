WITH receipts AS (${timely_receipts})
SELECT l.receipt_id AS large_receipt_id, p.receipt_id AS probe_receipt_id, account_id_hash,
       l.amount_gbp AS large_amount_gbp, p.amount_gbp AS probe_amount_gbp,
       (epoch_us(l.event_timestamp) - epoch_us(p.event_timestamp)) / 1e6 AS gap_seconds
FROM receipts l JOIN receipts p USING (account_id_hash)
WHERE l.amount_gbp >= 5000 AND p.amount_gbp > 0 AND p.amount_gbp <= 5 AND gap_seconds > 0 AND gap_seconds <= 600
