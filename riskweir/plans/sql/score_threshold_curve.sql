WITH silver AS (${labelled_payments})
SELECT score_threshold, count(*) AS flagged_count, count(*) FILTER (is_fraud) AS caught_count,
       (SELECT count(*) FROM silver WHERE is_fraud) - caught_count AS missed_count,
       coalesce(sum(amount_gbp) FILTER (is_fraud), 0) AS caught_amount_gbp,
       caught_count / flagged_count AS alert_precision,
       caught_count / (SELECT nullif(count(*), 0) FROM silver WHERE is_fraud) AS alert_recall
FROM (SELECT DISTINCT risk_score AS score_threshold FROM silver)
JOIN silver ON risk_score >= score_threshold
GROUP BY score_threshold
