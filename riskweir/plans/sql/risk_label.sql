-- The standard label of `risk_score`.
CASE WHEN risk_score >= 0.6 THEN 'SAR_ELIGIBLE'
     WHEN risk_score >= 0.4 THEN 'ENHANCED_DUE_DILIGENCE'
     WHEN risk_score >= 0.2 THEN 'ELEVATED'
     ELSE 'LOW' END
