SELECT transaction_id, event_timestamp, submitted_at,
       (epoch_us(submitted_at) - epoch_us(event_timestamp)) / 6e7 AS minutes_to_submit,
       CASE WHEN minutes_to_submit <= 60 THEN 'MET'
            WHEN minutes_to_submit > 60 THEN 'BREACHED'
            WHEN sar_status = 'DISMISSED' THEN 'DISMISSED'
            ELSE 'OPEN' END AS sla_outcome
FROM (${reviewed_cases})
