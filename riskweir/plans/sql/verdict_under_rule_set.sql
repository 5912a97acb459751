-- The score and label of a current payment under the checked rule set that it is joined to.
round(numbers[4] * (amount_gbp >= numbers[1])::INT
      + numbers[5] * ((is_international OR list_contains(countries, country_code)) IS TRUE)::INT
      + numbers[6] * (list_contains(categories, upper(merchant_category)) IS TRUE)::INT
      + numbers[7] * risk_geo_mismatch + numbers[8] * risk_round_amount, 4) AS new_score,
CASE WHEN new_score >= numbers[2] THEN 'SAR_ELIGIBLE'
     WHEN new_score >= numbers[3] THEN 'ENHANCED_DUE_DILIGENCE'
     WHEN new_score >= 0.2 THEN 'ELEVATED'
     WHEN new_score IS NOT NULL THEN 'LOW' END AS new_label
