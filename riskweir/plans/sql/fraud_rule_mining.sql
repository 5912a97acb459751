WITH silver AS (${labelled_payments}),
described AS (
    SELECT is_fraud,
           list_sort([trait FOR trait IN ['type=' || transaction_type, 'category=' || upper(merchant_category),
                                          'country=' || country_code,
                                          CASE risk_high_value WHEN 1 THEN 'risk_high_value' END,
                                          CASE risk_international WHEN 1 THEN 'risk_international' END,
                                          CASE risk_merchant_category WHEN 1 THEN 'risk_merchant_category' END,
                                          CASE risk_geo_mismatch WHEN 1 THEN 'risk_geo_mismatch' END,
                                          CASE risk_round_amount WHEN 1 THEN 'risk_round_amount' END]
                      IF trait IS NOT NULL]) AS traits
    FROM silver
),
subsets AS (SELECT *, unnest(range(1, 1 << len(traits))) AS mask FROM described),
counted AS (
    SELECT array_to_string([trait FOR trait, place IN traits IF (mask >> (place - 1)) & 1 = 1], ' & ') AS rule_text,
           count(*) AS match_count, count(*) FILTER (is_fraud) AS fraud_count,
           (SELECT count(*) FROM silver) AS all_rows, (SELECT count(*) FROM silver WHERE is_fraud) AS all_frauds
    FROM subsets
    GROUP BY 1
)
SELECT rule_text, match_count, fraud_count, fraud_count / match_count AS confidence,
       confidence / (all_frauds / all_rows) AS lift
FROM counted
WHERE fraud_count >= 3 AND 50 * fraud_count >= all_frauds AND fraud_count * all_rows >= 2 * match_count * all_frauds
