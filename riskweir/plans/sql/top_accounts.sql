WITH totals AS (
    SELECT account_id_hash, sum(amount_gbp::VARCHAR::DECIMAL(30, 10) * risk_score::DECIMAL(5, 4)) AS risk_value,
           count(*) AS transaction_count, count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS sar_count,
           sum(amount_gbp) AS total_amount_gbp
    FROM (${current_payments})
    GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY risk_value DESC, account_id_hash))::INT AS account_rank, account_id_hash,
       risk_value::DOUBLE AS risk_value_gbp, transaction_count, sar_count, total_amount_gbp
FROM totals
QUALIFY account_rank <= 100
