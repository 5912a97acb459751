WITH transfers AS (SELECT *, amount_gbp::VARCHAR::DECIMAL(30, 10) AS exact_amount FROM (${bank_transfers}))
SELECT i.transaction_id, i.counterparty_iban_hash AS recipient_iban_hash, i.event_timestamp, i.amount_gbp,
       count(*) AS onward_count, sum(o.amount_gbp) AS onward_amount_gbp, min(o.event_timestamp) AS first_onward_at
FROM transfers i
JOIN transfers o ON o.iban_hash = i.counterparty_iban_hash
                AND epoch_us(o.event_timestamp) - epoch_us(i.event_timestamp) BETWEEN 1 AND 86400000000
WHERE i.amount_gbp >= 5000
GROUP BY 1, 2, 3, 4, i.exact_amount
HAVING 5 * sum(o.exact_amount) >= 4 * i.exact_amount
