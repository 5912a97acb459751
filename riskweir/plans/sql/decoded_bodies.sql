-- The rows of `bodies` with the event fields decoded from their `text`.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc FROM bodies
), fields AS (
    SELECT *,
           doc ->> 'transaction_id' AS transaction_id,
           doc ->> 'account_id' AS account_id,
           doc ->> 'iban' AS iban,
           doc ->> 'counterparty_iban' AS counterparty_iban,
           CASE WHEN json_type(doc, 'amount_gbp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'amount_gbp')::DOUBLE END AS amount_gbp,
           doc ->> 'currency' AS currency,
           doc ->> 'transaction_type' AS transaction_type,
           doc ->> 'merchant_category' AS merchant_category,
           doc ->> 'country_code' AS country_code,
           CASE WHEN json_type(doc, 'event_timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((doc ->> 'event_timestamp')::BIGINT))
                WHEN regexp_full_match(doc ->> 'event_timestamp',
                         '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(regexp_replace(doc ->> 'event_timestamp', '^(.{19}[.\d]*)\z', '\1Z') AS TIMESTAMPTZ)
           END AS event_timestamp,
           doc ->> 'device_id' AS device_id,
           doc ->> 'ip_country' AS ip_country,
           CASE WHEN json_type(doc, 'is_international') = 'BOOLEAN'
                THEN (doc ->> 'is_international')::BOOLEAN END AS is_international
    FROM objects
)
SELECT * EXCLUDE (text, doc),
       doc IS NULL
       OR (amount_gbp IS NULL AND (doc ->> 'amount_gbp') IS NOT NULL)
       OR (event_timestamp IS NULL AND (doc ->> 'event_timestamp') IS NOT NULL)
       OR (is_international IS NULL AND (doc ->> 'is_international') IS NOT NULL) AS malformed
FROM fields
