WITH cases AS (
    SELECT transaction_id, enqueued_time,
           time_bucket(INTERVAL 1 HOUR, enqueued_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS first_check
    FROM (${current_payments})
    WHERE risk_label = 'SAR_ELIGIBLE'
), checks AS (
    SELECT transaction_id,
           unnest(generate_series(first_check, (SELECT max(first_check) FROM cases), INTERVAL 1 HOUR)) AS check_at
    FROM cases
), statuses AS (
    SELECT check_at, coalesce(arg_max(sar_status, (acted_at, action_id)), 'PENDING_NCA_REVIEW') AS status
    FROM checks c
    LEFT JOIN (FROM sar_reviews WHERE sar_status IS NOT NULL) r
           ON r.transaction_id = c.transaction_id AND acted_at <= check_at
    GROUP BY check_at, c.transaction_id
)
SELECT check_at, count(*) FILTER (status = 'PENDING_NCA_REVIEW') AS pending_count, pending_count > 100 AS alert
FROM statuses
GROUP BY 1
