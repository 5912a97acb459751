-- The dashboard figures of the rows of `transactions`. Sums are whole numbers of tiny units, so rounding is exact.
WITH exact AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket, transaction_type, risk_label, count(*) AS n,
           sum((amount_gbp::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT) AS amount_units,
           max(amount_gbp::VARCHAR::DECIMAL(28, 8)) AS largest,
           sum((risk_score * 10000)::BIGINT) AS score_units,
           count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS sar_count
    FROM transactions
    GROUP BY 1, 2, 3
)
SELECT hour_bucket, transaction_type, risk_label, n AS transaction_count,
       sign(amount_units) * ((abs(amount_units) + 500000) // 1000000) / 100 AS total_amount_gbp,
       sign(amount_units) * ((abs(amount_units) + 500000 * n) // (1000000 * n)) / 100 AS avg_amount_gbp,
       round(largest, 2)::DOUBLE AS max_amount_gbp,
       ((2 * score_units + n) // (2 * n)) / 10000 AS avg_risk_score,
       sar_count,
       CASE WHEN score_units >= 6000 * n THEN 'Red' WHEN score_units >= 4000 * n THEN 'Amber' ELSE 'Green' END AS rag_status
FROM exact
