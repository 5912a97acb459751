WITH adopted AS (
    FROM (${checked_rule_sets})
    WHERE status = 'OK' AND valid_from IS NOT NULL
    ORDER BY valid_from DESC, rule_set_id DESC
    LIMIT 1
), rescored AS (
    SELECT transaction_id, transaction_type, event_timestamp, risk_label AS old_label,
           coalesce(new_score, risk_score) AS risk_score, coalesce(new_label, risk_label) AS risk_label
    FROM (SELECT *, ${verdict_under_rule_set} FROM (${current_payments}) LEFT JOIN adopted ON true)
)
SELECT transaction_id, old_label, risk_score, risk_label,
       coalesce(sar_status, CASE WHEN risk_label = 'SAR_ELIGIBLE' THEN 'PENDING_NCA_REVIEW' END) AS sar_status,
       count(*) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, event_timestamp), transaction_type, risk_label)
           AS kpi_count
FROM rescored LEFT JOIN (SELECT transaction_id, sar_status FROM (${reviewed_cases})) USING (transaction_id)
