SELECT (grouping(hour_bucket) + grouping(transaction_type) + grouping(risk_label))::INT AS rollup_level,
       hour_bucket, transaction_type, risk_label, ${kpi_measures}
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket FROM (${current_payments}))
GROUP BY ROLLUP (hour_bucket, transaction_type, risk_label)
HAVING count(*) > 0
