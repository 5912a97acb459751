WITH trials AS (
    SELECT *, unnest((SELECT list(r) FROM (${checked_rule_sets}) r WHERE status = 'OK'), max_depth := 2)
    FROM (${current_payments})
)
SELECT rule_set_id, risk_label AS old_label, new_label, count(*) AS transaction_count,
       sum(amount_gbp) AS total_amount_gbp, avg(new_score) AS avg_new_score
FROM (SELECT *, ${verdict_under_rule_set} FROM trials)
GROUP BY ALL
