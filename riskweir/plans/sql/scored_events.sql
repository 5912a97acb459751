-- The rows of `events` with the standard factors, score and label.
SELECT *,
       round(0.35 * risk_high_value + 0.20 * risk_international + 0.20 * risk_merchant_category
             + 0.10 * risk_geo_mismatch + 0.15 * risk_round_amount, 4) AS risk_score,
       ${risk_label} AS risk_label
FROM (
    SELECT *,
           ((amount_gbp >= 5000) IS TRUE)::DOUBLE AS risk_high_value,
           ((is_international OR country_code IN ('KP', 'IR', 'MM', 'BY', 'RU', 'SY', 'CU', 'VE', 'YE', 'LY', 'SO', 'SD'))
               IS TRUE)::DOUBLE AS risk_international,
           ((upper(merchant_category) IN ('CRYPTO', 'GAMBLING', 'MONEY_TRANSFER', 'WIRE_TRANSFER', 'PREPAID_CARDS',
                                          'FOREIGN_EXCHANGE', 'JEWELLERY')) IS TRUE)::DOUBLE AS risk_merchant_category,
           ((ip_country <> country_code) IS TRUE)::DOUBLE AS risk_geo_mismatch,
           ((isfinite(amount_gbp) AND amount_gbp > 0 AND amount_gbp % 1000 = 0) IS TRUE)::DOUBLE AS risk_round_amount
    FROM events
)
