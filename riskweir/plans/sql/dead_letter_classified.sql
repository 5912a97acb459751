SELECT * REPLACE (
    CASE WHEN malformed AND coalesce(transaction_id, account_id_hash, iban_hash, counterparty_iban_hash,
                                     amount_gbp::TEXT, currency, transaction_type, merchant_category, country_code,
                                     event_timestamp::TEXT, device_id, ip_country, is_international::TEXT) IS NULL
         THEN 'PARSE_ERROR' ELSE failure_category END AS failure_category
)
FROM (${dead_letter_stream})
JOIN (SELECT DISTINCT partition_id, sequence_number, malformed FROM (${parse_events}))
    USING (partition_id, sequence_number)
