WITH letters AS (SELECT DISTINCT partition_id, sequence_number FROM (${dead_letter_stream})),
ingested AS (${ingest_stream}),
bodies AS (
    SELECT partition_id, sequence_number, review_id, corrected_body AS text
    FROM (${dead_letter_decisions}) JOIN letters USING (partition_id, sequence_number)
    WHERE review_status = 'FIXED'
),
events AS (SELECT *, ${is_complete} AS is_valid FROM (${decoded_bodies})),
judged AS (
    SELECT *,
           CASE WHEN NOT is_valid THEN 'STILL_INVALID'
                WHEN transaction_id IN (SELECT transaction_id FROM ingested)
                     OR EXISTS (FROM events o WHERE o.is_valid AND o.transaction_id = e.transaction_id
                                                AND o.review_id < e.review_id) THEN 'DUPLICATE'
                ELSE 'REPLAYED' END AS outcome
    FROM (${scored_events}) e
)
SELECT partition_id, sequence_number, review_id, outcome, transaction_id, amount_gbp,
       CASE WHEN outcome = 'REPLAYED' THEN risk_score END AS risk_score,
       CASE WHEN outcome = 'REPLAYED' THEN risk_label END AS risk_label
FROM judged
