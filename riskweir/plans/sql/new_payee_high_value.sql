WITH paid AS (FROM (${current_payments}) WHERE amount_gbp > 0),
firsts AS (
    SELECT * FROM paid
    WHERE counterparty_iban <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id_hash, counterparty_iban ORDER BY event_timestamp, receipt_id) = 1
)
SELECT f.transaction_id, f.account_id_hash, f.counterparty_iban_hash, f.event_timestamp, f.amount_gbp,
       count(h.transaction_id) AS prior_count, max(h.amount_gbp) AS prior_max_gbp
FROM firsts f
LEFT JOIN paid h ON h.account_id_hash = f.account_id_hash AND h.event_timestamp < f.event_timestamp
WHERE f.amount_gbp >= 5000
GROUP BY ALL
