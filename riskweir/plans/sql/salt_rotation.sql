SELECT DISTINCT transaction_id, sha256(account_id || 'next-demo-salt') AS account_id_hash,
       sha256(iban || 'next-demo-salt') AS iban_hash,
       sha256(counterparty_iban || 'next-demo-salt') AS counterparty_iban_hash
FROM payments
WHERE receipt_id IN (SELECT receipt_id FROM (${current_payments}))
