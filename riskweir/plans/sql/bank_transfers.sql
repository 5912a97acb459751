-- The current payments that move money between two different known bank accounts.
SELECT * FROM (${labelled_payments})
WHERE amount_gbp > 0 AND iban <> '' AND counterparty_iban <> '' AND iban <> counterparty_iban
