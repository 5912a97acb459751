WITH trials AS (
    SELECT *, unnest((SELECT list(r) FROM (${checked_rule_sets}) r WHERE status = 'OK'), max_depth := 2)
    FROM (${labelled_payments})
)
SELECT rule_set_id, count(*) FILTER (WHERE new_label = 'SAR_ELIGIBLE') AS flagged_count,
       count(*) FILTER (WHERE new_label = 'SAR_ELIGIBLE' AND is_fraud) AS caught_count,
       count(*) FILTER (WHERE new_label <> 'SAR_ELIGIBLE' AND is_fraud) AS missed_count,
       caught_count / nullif(flagged_count, 0) AS alert_precision,
       caught_count / nullif(caught_count + missed_count, 0) AS alert_recall
FROM (SELECT *, ${verdict_under_rule_set} FROM trials)
GROUP BY rule_set_id
