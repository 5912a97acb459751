WITH reads AS (${message_reads}),
measured(check_name, usual_limit, measured_at, measure) AS (
    SELECT 'fraud_spike', 50, time_bucket(INTERVAL 5 MINUTES, event_timestamp), count(*)::DOUBLE
    FROM (${timely_receipts})
    WHERE amount_gbp >= 5000
    GROUP BY 3
    UNION ALL
    SELECT 'lag', 120, (SELECT max(committed_at) FROM stream_commits c WHERE c.batch_id = reads.batch_id),
           max(epoch_us(committed_at) - epoch_us(enqueued_time)) / 1e6
    FROM reads
    GROUP BY batch_id
    UNION ALL
    SELECT 'dead_letter_spike', 10, minute_start, sum(dead_letter_count) FROM (${dead_letter_rate}) GROUP BY 3
    UNION ALL
    SELECT 'sar_backlog', 100, check_at, pending_count FROM (${alert_sar_backlog})
    UNION ALL
    SELECT 'detection', 30, event_timestamp, (epoch_us(min(committed_at)) - epoch_us(event_timestamp)) / 1e6
    FROM (${ingest_stream}) JOIN reads USING (partition_id, sequence_number)
    WHERE risk_label = 'SAR_ELIGIBLE'
    GROUP BY partition_id, sequence_number, event_timestamp
    UNION ALL
    SELECT 'submission', 60, event_timestamp, minutes_to_submit FROM (${sar_submission_sla})
)
SELECT profile, check_name, timezone('UTC', measured_at)::DATE AS breach_date, limit_value, count(*) AS breach_count,
       max(measure) AS worst_value
FROM (SELECT *, unnest(['default', 'strict']) AS profile, usual_limit / unnest([1, 2]) AS limit_value FROM measured)
WHERE measure > limit_value
GROUP BY ALL
