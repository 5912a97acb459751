WITH silver AS (${current_payments}),
favourites AS (
    SELECT account_id_hash, upper(merchant_category) AS top_category
    FROM silver
    WHERE merchant_category <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY account_id_hash ORDER BY count(*) DESC, top_category) = 1
)
SELECT account_id_hash, count(*) AS transaction_count, count(*) FILTER (amount_gbp >= 5000) AS high_value_count,
       count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS sar_count, sum(amount_gbp) AS total_amount_gbp,
       median(amount_gbp) AS median_amount_gbp, avg(risk_score) AS avg_risk_score,
       count(DISTINCT nullif(device_id, '')) AS device_count, count(DISTINCT nullif(country_code, '')) AS country_count,
       top_category, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM silver LEFT JOIN favourites USING (account_id_hash)
GROUP BY ALL
