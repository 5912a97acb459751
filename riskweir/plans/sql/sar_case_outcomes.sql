WITH cases AS (
    SELECT *, EXISTS (FROM fraud_reports r WHERE r.transaction_id = c.transaction_id AND outcome = 'CONFIRMED') AS is_fraud
    FROM (${reviewed_cases}) c
)
SELECT date_trunc('week', event_date)::DATE AS week_start, sar_status, count(*) AS case_count,
       count(*) FILTER (is_fraud) AS fraud_count, coalesce(sum(amount_gbp) FILTER (is_fraud), 0) AS fraud_amount_gbp,
       fraud_count / case_count AS fraud_rate
FROM cases
GROUP BY 1, 2
