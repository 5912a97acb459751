SELECT partition_id, sequence_number, count(*) AS bronze_rows,
       count(*) FILTER (${is_complete}) AS silver_rows,
       count(*) FILTER (NOT ${is_complete}) AS dead_letter_rows
FROM (${parse_events})
GROUP BY ALL
