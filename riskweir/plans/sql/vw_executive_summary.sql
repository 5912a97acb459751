SELECT timezone('UTC', hour_bucket)::DATE AS report_date,
       sum(transaction_count)::BIGINT AS total_transactions,
       sum(total_amount_gbp::VARCHAR::DECIMAL(28, 2))::DOUBLE AS total_value_gbp,
       sum(sar_count)::BIGINT AS total_sar_events,
       ((2000000 * total_sar_events + total_transactions) // (2 * total_transactions)) / 10000 AS sar_rate_pct,
       ((2 * sum((avg_risk_score * 10000)::BIGINT) + count(*)) // (2 * count(*))) / 10000 AS avg_risk_score,
       max(max_amount_gbp) AS max_single_txn_gbp
FROM (${vw_fraud_kpis})
WHERE hour_bucket >= (SELECT max(enqueued_time) FROM payments) - INTERVAL 24 HOURS
GROUP BY 1
