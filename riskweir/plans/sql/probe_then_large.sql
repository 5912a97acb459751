WITH silver AS (${current_payments})
SELECT l.transaction_id, l.account_id_hash, l.event_timestamp, l.amount_gbp, count(*) AS probe_count,
       min(p.event_timestamp) AS first_probe_at,
       arg_max(p.transaction_id, (p.event_timestamp, p.receipt_id)) AS last_probe_id
FROM silver l
JOIN silver p ON p.account_id_hash = l.account_id_hash
             AND epoch_us(l.event_timestamp) - epoch_us(p.event_timestamp) BETWEEN 1 AND 86400000000
WHERE l.amount_gbp >= 5000 AND p.amount_gbp > 0 AND p.amount_gbp <= 5
GROUP BY ALL
