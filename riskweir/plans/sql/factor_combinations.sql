WITH combinations AS (
    SELECT n, n & 1 > 0 AS risk_high_value, n & 2 > 0 AS risk_international, n & 4 > 0 AS risk_merchant_category,
           n & 8 > 0 AS risk_geo_mismatch, n & 16 > 0 AS risk_round_amount,
           (0.35 * risk_high_value::INT + 0.20 * risk_international::INT + 0.20 * risk_merchant_category::INT
            + 0.10 * risk_geo_mismatch::INT + 0.15 * risk_round_amount::INT)::DOUBLE AS risk_score,
           ${risk_label} AS risk_label
    FROM range(32) AS numbers(n)
), seen AS (
    SELECT risk_high_value + 2 * risk_international + 4 * risk_merchant_category + 8 * risk_geo_mismatch
           + 16 * risk_round_amount AS n,
           count(*) AS total, count(*) FILTER (is_fraud) AS frauds
    FROM (${labelled_payments})
    GROUP BY 1
)
SELECT combinations.* EXCLUDE (n), coalesce(total, 0) AS transaction_count, coalesce(frauds, 0) AS fraud_count,
       frauds / total AS fraud_rate
FROM combinations LEFT JOIN seen USING (n)
