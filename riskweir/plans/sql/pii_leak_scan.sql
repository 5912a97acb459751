WITH texts AS (
    SELECT transaction_id, unnest(['merchant_category', 'device_id']) AS column_name,
           regexp_extract_all(unnest([merchant_category, device_id]), '[A-Za-z0-9-]+|[^A-Za-z0-9-]+') AS runs
    FROM (${current_payments})
), pieces AS (
    SELECT transaction_id, column_name, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM texts
), known AS (
    SELECT DISTINCT identifier
    FROM (SELECT unnest([account_id, iban, counterparty_iban]) AS identifier FROM payments)
    WHERE regexp_full_match(identifier, '[A-Za-z0-9-]+')
)
SELECT transaction_id, column_name, count(DISTINCT identifier) AS leak_count,
       string_agg(CASE WHEN identifier IS NULL THEN run ELSE '[PII]' END, '' ORDER BY place) AS redacted_value
FROM pieces LEFT JOIN known ON run = identifier
GROUP BY 1, 2
HAVING leak_count > 0
