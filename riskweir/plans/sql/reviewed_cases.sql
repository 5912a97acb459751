-- The suspicious current payments, each with its present status.
WITH decisions AS (
    SELECT transaction_id, arg_max(sar_status, (acted_at, action_id)) AS decision,
           min(acted_at) FILTER (sar_status = 'SUBMITTED') AS submitted_at
    FROM sar_reviews
    WHERE sar_status IS NOT NULL
    GROUP BY 1
)
SELECT *, coalesce(decision, 'PENDING_NCA_REVIEW') AS sar_status
FROM (${current_payments}) LEFT JOIN decisions USING (transaction_id)
WHERE risk_label = 'SAR_ELIGIBLE'
