WITH stages(stage, ends) AS (VALUES (1, TIMESTAMPTZ '2025-04-01 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')),
views(view_name) AS (VALUES ('vw_fraud_kpis'), ('vw_sar_queue'), ('vw_dead_letter'), ('vw_executive_summary')),
loaded AS (FROM (${current_payments}) JOIN stages ON enqueued_time < ends),
kpis AS (
    SELECT 1 AS stage, * FROM (WITH transactions AS (FROM loaded WHERE stage = 1) FROM (${rounded_kpis}))
    UNION ALL
    SELECT 2, * FROM (${vw_fraud_kpis})
), shown(stage, view_name, shown_at, amount) AS (
    SELECT stage, 'vw_fraud_kpis', hour_bucket, total_amount_gbp FROM kpis
    UNION ALL
    SELECT stage, 'vw_executive_summary', timezone('UTC', timezone('UTC', hour_bucket)::DATE::TIMESTAMP),
           sum(total_amount_gbp)
    FROM kpis
    WHERE hour_bucket >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
    GROUP BY 1, 3
    UNION ALL
    SELECT stage, 'vw_sar_queue', enqueued_time, round(amount_gbp::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
    FROM loaded
    WHERE risk_label = 'SAR_ELIGIBLE' AND 'PENDING_NCA_REVIEW' = coalesce((
        SELECT arg_max(sar_status, (acted_at, action_id)) FROM sar_reviews r
        WHERE r.transaction_id = loaded.transaction_id AND sar_status IS NOT NULL AND acted_at < ends
    ), 'PENDING_NCA_REVIEW')
    UNION ALL
    SELECT stage, 'vw_dead_letter', enqueued_time, NULL
    FROM (${dead_letter_stream}) letter JOIN stages ON enqueued_time < ends
    WHERE 'PENDING' = coalesce((
        SELECT arg_max(r.review_status, (reviewed_at, review_id)) FROM dead_letter_reviews r
        WHERE r.partition_id = letter.partition_id AND r.sequence_number = letter.sequence_number
          AND r.review_status IS NOT NULL AND reviewed_at < ends
    ), 'PENDING')
)
SELECT stage, view_name, count(shown_at) AS row_count, max(shown_at) AS newest_at, sum(amount) AS value_gbp
FROM (SELECT stage, unnest((SELECT list(view_name) FROM views)) AS view_name FROM stages)
LEFT JOIN shown USING (stage, view_name)
GROUP BY 1, 2
