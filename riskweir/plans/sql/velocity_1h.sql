WITH silver AS (${current_payments})
SELECT p.transaction_id, p.account_id_hash, p.event_timestamp, count(*) AS count_1h, sum(o.amount_gbp) AS amount_1h_gbp
FROM silver p
JOIN silver o ON o.account_id_hash = p.account_id_hash
             AND epoch_us(p.event_timestamp) - epoch_us(o.event_timestamp) BETWEEN 0 AND 3600000000
GROUP BY ALL
