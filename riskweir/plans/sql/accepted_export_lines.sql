-- The export lines that hold a complete event, typed, with their place in their file.
WITH split AS (
    SELECT file_name, line_number,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM export_lines
    WHERE line_number <> 1 AND line_text <> ''
), typed AS (
    SELECT file_name, line_number, f[1] AS transaction_id, f[2] AS account_id, f[3] AS iban, f[4] AS counterparty_iban,
           CASE WHEN regexp_full_match(f[5], '-?\d+(\.\d+)?') THEN f[5]::DOUBLE END AS amount_gbp,
           f[6] AS currency, f[7] AS transaction_type, f[8] AS merchant_category, f[9] AS country_code,
           CASE WHEN regexp_full_match(f[10], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN timezone('UTC', try_strptime(f[10], '%Y-%m-%d %H:%M:%S')) END AS event_timestamp,
           f[11] AS device_id, f[12] AS ip_country,
           CASE lower(f[13]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_international
    FROM split
    WHERE len(f) = 13
)
SELECT * FROM typed WHERE ${is_complete}
