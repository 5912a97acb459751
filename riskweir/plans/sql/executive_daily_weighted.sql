WITH daily AS (
    SELECT timezone('Europe/London', event_timestamp)::DATE AS report_date, count(*) AS total_transactions,
           sum(amount_gbp) AS total_value_gbp, count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS total_sar_events,
           max(amount_gbp) AS max_single_txn_gbp, avg(risk_score) AS weighted_risk_score
    FROM (${current_payments})
    GROUP BY 1
)
SELECT *, 100 * total_sar_events / total_transactions AS sar_rate_pct,
       100 * sum(total_sar_events) OVER seven_dates / sum(total_transactions) OVER seven_dates AS sar_rate_7d_pct
FROM daily
WINDOW seven_dates AS (ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
