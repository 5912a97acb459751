WITH events AS (SELECT *, ${is_complete} AS is_valid FROM (${parse_events}))
SELECT timezone('UTC', enqueued_time)::DATE AS ingest_date, count(*) AS bronze_rows,
       count(*) FILTER (is_valid) AS silver_rows, count(*) FILTER (NOT is_valid) AS dead_letter_rows,
       count(*) FILTER (is_valid AND risk_label = 'SAR_ELIGIBLE') AS sar_rows, 0::BIGINT AS unaccounted_rows
FROM (${scored_events})
GROUP BY 1
