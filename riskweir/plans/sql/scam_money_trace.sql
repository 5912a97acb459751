WITH RECURSIVE transfers AS (${bank_transfers}),
chains AS (
    SELECT transaction_id, 0 AS hops, transaction_id AS origin_transaction_id, iban_hash, counterparty_iban_hash,
           amount_gbp, event_timestamp
    FROM transfers
    WHERE transaction_id IN (SELECT transaction_id FROM fraud_reports
                             WHERE outcome = 'CONFIRMED' AND fraud_type = 'PUSH_PAYMENT')
    UNION
    SELECT t.transaction_id, hops + 1, origin_transaction_id, t.iban_hash, t.counterparty_iban_hash, t.amount_gbp,
           t.event_timestamp
    FROM chains c
    JOIN transfers t ON t.iban_hash = c.counterparty_iban_hash
                    AND epoch_us(t.event_timestamp) - epoch_us(c.event_timestamp) BETWEEN 1 AND 86400000000
)
SELECT * FROM chains
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY hops, origin_transaction_id) = 1
