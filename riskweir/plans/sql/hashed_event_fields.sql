-- The event fields with the identifiers hashed under the demonstration salt.
transaction_id, sha256(account_id || 'demo-salt') AS account_id_hash, sha256(iban || 'demo-salt') AS iban_hash,
sha256(counterparty_iban || 'demo-salt') AS counterparty_iban_hash, amount_gbp, currency, transaction_type,
merchant_category, country_code, event_timestamp, device_id, ip_country, is_international
