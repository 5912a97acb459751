SELECT device_id, count(DISTINCT account_id_hash) AS account_count, count(*) AS transaction_count,
       count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS sar_count, sum(amount_gbp) AS total_amount_gbp,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM (${current_payments})
WHERE device_id <> ''
GROUP BY 1
HAVING account_count >= 2
