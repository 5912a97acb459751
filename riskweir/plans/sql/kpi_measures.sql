-- The six KPI measures of a group of scored payments.
count(*) AS transaction_count, sum(amount_gbp) AS total_amount_gbp, avg(amount_gbp) AS avg_amount_gbp,
max(amount_gbp) AS max_amount_gbp, avg(risk_score) AS avg_risk_score,
count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS sar_count
