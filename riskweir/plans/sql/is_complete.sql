-- All five mandatory fields are present.
(transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount_gbp IS NOT NULL
 AND event_timestamp IS NOT NULL AND transaction_type IS NOT NULL)
