WITH paid AS (FROM (${current_payments}) WHERE amount_gbp > 0 AND counterparty_iban <> ''),
fan_in AS (
    SELECT p.transaction_id, p.counterparty_iban_hash, p.account_id_hash, p.event_timestamp, p.amount_gbp,
           count(DISTINCT o.account_id_hash) AS payers
    FROM paid p
    JOIN paid o ON o.counterparty_iban_hash = p.counterparty_iban_hash
               AND epoch_us(p.event_timestamp) - epoch_us(o.event_timestamp) BETWEEN 0 AND 86400000000
    GROUP BY ALL
)
SELECT counterparty_iban_hash, max(payers) AS peak_payers,
       first(event_timestamp ORDER BY payers DESC, event_timestamp) AS peak_at,
       count(DISTINCT account_id_hash) AS payer_count, count(*) AS transaction_count, sum(amount_gbp) AS total_amount_gbp
FROM fan_in
GROUP BY 1
HAVING peak_payers >= 2
