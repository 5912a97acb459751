WITH events AS (
    SELECT *, enqueued_time >= '2025-04-01 00:00:00Z' AS in_source,
           bool_or(NOT in_source) OVER (PARTITION BY transaction_id) AS in_target
    FROM payments
    WHERE ${is_complete} AND isfinite(amount_gbp)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY in_source DESC, event_timestamp DESC, receipt_id DESC) = 1
)
SELECT ${hashed_event_fields}, receipt_id, risk_score, risk_label,
       CASE WHEN NOT in_source THEN 'KEPT' WHEN in_target THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM (${scored_events})
