-- The latest usable row of each transaction, with its factors and with raw identifiers beside their hashes.
WITH events AS (
    SELECT * FROM payments
    WHERE ${is_complete} AND isfinite(amount_gbp)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC, receipt_id DESC) = 1
)
SELECT ${hashed_event_fields}, receipt_id, enqueued_time, risk_score, risk_label,
       iban, counterparty_iban, timezone('UTC', event_timestamp)::DATE AS event_date,
       risk_high_value, risk_international, risk_merchant_category, risk_geo_mismatch, risk_round_amount
FROM (${scored_events})
