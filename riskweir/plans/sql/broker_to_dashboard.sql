WITH transactions AS (
    SELECT * FROM (${ingest_stream})
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY event_timestamp DESC, partition_id DESC, sequence_number DESC) = 1
)
SELECT * FROM (${rounded_kpis})
