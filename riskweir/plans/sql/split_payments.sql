SELECT account_id_hash, counterparty_iban_hash, event_date, count(*) AS payment_count,
       sum(amount_gbp) AS total_amount_gbp, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM (${current_payments})
WHERE amount_gbp >= 4000 AND amount_gbp < 5000 AND counterparty_iban <> ''
GROUP BY ALL
HAVING count(*) >= 2
