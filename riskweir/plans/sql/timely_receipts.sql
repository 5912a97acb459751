-- Each usable receipt that arrived within ten minutes after its event, once, scored.
WITH events AS (
    SELECT DISTINCT *, sha256(account_id || 'demo-salt') AS account_id_hash
    FROM payments
    WHERE ${is_complete} AND isfinite(amount_gbp)
      AND epoch_us(enqueued_time) - epoch_us(event_timestamp) BETWEEN 0 AND 600000000
)
SELECT * FROM (${scored_events})
