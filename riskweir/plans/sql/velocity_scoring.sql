WITH rescored AS (
    SELECT transaction_id, risk_score AS standard_score, risk_label AS standard_label,
           (count_1h >= 3)::DOUBLE AS risk_velocity,
           round(standard_score + 0.15 * (risk_velocity - risk_round_amount), 4) AS risk_score
    FROM (${current_payments}) JOIN (${velocity_1h}) USING (transaction_id)
)
SELECT transaction_id, standard_score AS risk_score, standard_label AS risk_label, risk_velocity,
       rescored.risk_score AS velocity_score, ${risk_label} AS velocity_label
FROM rescored
