SELECT account_id_hash, event_date, count(*) AS case_count, sum(amount_gbp) AS total_amount_gbp,
       max(risk_score) AS max_risk_score, list(transaction_id ORDER BY event_timestamp, receipt_id) AS transaction_ids,
       [reason FOR reason IN [CASE max(risk_geo_mismatch) WHEN 1 THEN 'risk_geo_mismatch' END,
                              CASE max(risk_high_value) WHEN 1 THEN 'risk_high_value' END,
                              CASE max(risk_international) WHEN 1 THEN 'risk_international' END,
                              CASE max(risk_merchant_category) WHEN 1 THEN 'risk_merchant_category' END,
                              CASE max(risk_round_amount) WHEN 1 THEN 'risk_round_amount' END]
        IF reason IS NOT NULL] AS reasons
FROM (${reviewed_cases})
WHERE sar_status = 'PENDING_NCA_REVIEW'
GROUP BY 1, 2
