SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket, transaction_type, risk_label, ${kpi_measures}
FROM (${current_payments})
GROUP BY 1, 2, 3
