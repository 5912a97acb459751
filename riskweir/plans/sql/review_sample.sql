SELECT transaction_id, event_date, risk_label,
       (row_number() OVER (stratum ORDER BY sha256(transaction_id || 'audit-1')))::INT AS sample_rank,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS sample_weight
FROM (${current_payments})
WINDOW stratum AS (PARTITION BY event_date, risk_label)
QUALIFY sample_rank <= 5
