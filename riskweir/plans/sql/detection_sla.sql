WITH latencies AS (
    SELECT event_timestamp, (epoch_us(min(committed_at)) - epoch_us(event_timestamp)) / 1e6 AS latency
    FROM (${ingest_stream}) JOIN (${message_reads}) USING (partition_id, sequence_number)
    WHERE risk_label = 'SAR_ELIGIBLE'
    GROUP BY partition_id, sequence_number, event_timestamp
)
SELECT timezone('UTC', event_timestamp)::DATE AS event_date, count(*) AS sar_messages,
       count(*) FILTER (latency <= 30) AS met_count, count(*) FILTER (latency > 30) AS breached_count,
       count(*) - count(latency) AS undetected_count, max(latency) AS max_latency_seconds
FROM latencies
GROUP BY 1
