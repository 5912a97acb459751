WITH located AS (
    SELECT *, upper(trim(country_code, ' ')) AS to_country FROM (${current_payments}) WHERE to_country <> ''
)
SELECT transaction_id, account_id_hash, lag(transaction_id) OVER journey AS previous_transaction_id,
       lag(to_country) OVER journey AS from_country, to_country, event_timestamp,
       (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER journey)) / 1e6 AS gap_seconds
FROM located
WINDOW journey AS (PARTITION BY account_id_hash ORDER BY event_timestamp, receipt_id)
QUALIFY from_country <> to_country AND gap_seconds <= 3600
