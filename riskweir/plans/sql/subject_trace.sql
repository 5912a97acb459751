WITH wanted AS (
    SELECT raw_identifier, sha256(raw_identifier || 'demo-salt') AS identifier_hash, min(request_id) AS request_id
    FROM subject_requests
    WHERE request_type = 'TRACE' AND raw_identifier <> ''
    GROUP BY 1
), landed AS (
    SELECT *, 'silver' AS stored_in FROM (${ingest_stream})
    UNION BY NAME
    SELECT *, 'dead_letter' AS stored_in FROM (${dead_letter_stream})
), hashes AS (
    SELECT partition_id, sequence_number, unnest(['account_id', 'iban', 'counterparty_iban']) AS place,
           unnest([account_id_hash, iban_hash, counterparty_iban_hash]) AS identifier_hash
    FROM landed
), tokens AS (
    -- As text, a blob shows each byte that is not plain ASCII as \xNN.
    SELECT partition_id, sequence_number,
           unnest(regexp_extract_all(regexp_replace(body::VARCHAR, '\\x..', ' ', 'g'), '[A-Za-z0-9-]+')) AS token
    FROM broker_messages
), places AS (
    SELECT request_id, partition_id, sequence_number, place FROM hashes JOIN wanted USING (identifier_hash)
    UNION
    SELECT request_id, partition_id, sequence_number, 'body' FROM tokens JOIN wanted ON token = raw_identifier
), queued AS (
    SELECT transaction_id, true AS has_case FROM landed WHERE stored_in = 'silver'
    GROUP BY 1
    HAVING arg_max(risk_label, (event_timestamp, partition_id, sequence_number)) = 'SAR_ELIGIBLE'
)
SELECT request_id, partition_id, sequence_number, list(place ORDER BY place) AS matched_on, stored_in, transaction_id,
       amount_gbp, event_timestamp, has_case IS TRUE AS sar_queued
FROM places JOIN landed USING (partition_id, sequence_number) LEFT JOIN queued USING (transaction_id)
GROUP BY ALL
