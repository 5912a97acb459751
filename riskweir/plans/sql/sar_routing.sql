WITH events AS (FROM payments WHERE ${is_complete})
SELECT CASE risk_label WHEN 'SAR_ELIGIBLE' THEN 'SAR' ELSE 'STANDARD' END AS route, receipt_id,
       ${hashed_event_fields}, risk_score, risk_label
FROM (${scored_events})
