WITH loaded AS (
    -- A row is part of the input from its own batch on.
    SELECT *, unnest(range(least(4, greatest(1, timezone('UTC', enqueued_time)::DATE - DATE '2025-03-30')), 5)) AS batch
    FROM payments
    WHERE ${is_complete} AND isfinite(amount_gbp)
), states AS (
    SELECT batch, receipt_id, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY batch, transaction_id ORDER BY event_timestamp DESC, receipt_id DESC) = 1
), before AS (
    SELECT batch + 1 AS batch, receipt_id, hour_bucket FROM states WHERE batch < 4
), touches AS (
    SELECT hour_bucket, max(batch)::INT AS last_batch
    FROM ((FROM states EXCEPT FROM before) UNION ALL (FROM before EXCEPT FROM states))
    GROUP BY 1
)
SELECT * FROM (${gold_fraud_kpis}) JOIN touches USING (hour_bucket)
