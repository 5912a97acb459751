WITH wanted AS (
    SELECT sha256(raw_identifier || 'demo-salt') AS identifier_hash, min(request_id) AS request_id
    FROM subject_requests
    WHERE request_type = 'TRACE' AND raw_identifier <> ''
    GROUP BY 1
), appearances AS (
    SELECT *, unnest(['account_id', 'iban', 'counterparty_iban']) AS matched_on,
           unnest([account_id_hash, iban_hash, counterparty_iban_hash]) AS identifier_hash
    FROM (${current_payments})
)
SELECT request_id, transaction_id, matched_on, identifier_hash, amount_gbp, event_timestamp, risk_label
FROM appearances JOIN wanted USING (identifier_hash)
