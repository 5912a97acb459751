WITH events AS (${accepted_export_lines})
SELECT ${hashed_event_fields}, risk_score, risk_label FROM (${scored_events})
