WITH claims AS (
    SELECT *, CASE WHEN isfinite(loss_gbp) THEN loss_gbp END AS loss
    FROM fraud_reports
    WHERE transaction_id IS NOT NULL AND outcome = 'CONFIRMED'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT date_trunc('month', timezone('UTC', reported_at))::DATE AS report_month,
       coalesce(fraud_type, 'UNKNOWN') AS fraud_type, coalesce(risk_label, 'UNMATCHED') AS risk_label,
       count(*) AS case_count, coalesce(sum(loss), 0) AS loss_gbp, count(*) - count(loss) AS unpriced_count
FROM claims LEFT JOIN (${current_payments}) USING (transaction_id)
GROUP BY 1, 2, 3
