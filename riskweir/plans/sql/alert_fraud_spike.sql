SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS high_value_count,
       sum(amount_gbp) AS total_amount_gbp
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start FROM (${timely_receipts}))
WHERE amount_gbp >= 5000
GROUP BY 1
HAVING count(*) > 50
