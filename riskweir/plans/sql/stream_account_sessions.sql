WITH marked AS (
    SELECT *, (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER activity > 1800000000) IS TRUE AS starts_anew
    FROM (${timely_receipts})
    WINDOW activity AS (PARTITION BY account_id_hash ORDER BY event_timestamp)
), numbered AS (
    SELECT *, sum(starts_anew::INT) OVER (PARTITION BY account_id_hash ORDER BY event_timestamp) AS burst FROM marked
)
SELECT account_id_hash, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS payment_count, sum(amount_gbp) AS total_amount_gbp, max(risk_score) AS max_risk_score
FROM numbered
GROUP BY account_id_hash, burst
