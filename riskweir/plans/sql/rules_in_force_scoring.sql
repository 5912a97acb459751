WITH rescored AS (
    SELECT transaction_id, rule_set_id, risk_score, risk_label, ${verdict_under_rule_set}
    FROM (${current_payments})
    LEFT JOIN (FROM (${checked_rule_sets}) WHERE status = 'OK') ON valid_from <= event_timestamp
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC, rule_set_id DESC) = 1
)
SELECT transaction_id, rule_set_id, coalesce(new_score, risk_score) AS risk_score,
       coalesce(new_label, risk_label) AS risk_label
FROM rescored
