SELECT transaction_id, CASE WHEN file_name < 'export_2025-03' THEN 1 ELSE 2 END AS load_batch, file_name, line_number,
       amount_gbp, transaction_type, event_timestamp
FROM (${accepted_export_lines})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_number) = 1
