WITH counts AS (
    SELECT transaction_id, count(*) AS row_count, count(DISTINCT receipt_id) AS receipt_count FROM payments GROUP BY 1
), versions AS (
    SELECT transaction_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (receipt_id, enqueued_time) FROM payments)
    GROUP BY 1
)
SELECT transaction_id, receipt_id, event_timestamp, amount_gbp, row_count, receipt_count, version_count
FROM payments JOIN counts USING (transaction_id) JOIN versions USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp DESC NULLS LAST, receipt_id DESC) = 1
