WITH findings AS (
    SELECT partition_id, sequence_number, count(commit_id) AS reads,
           CASE reads WHEN 0 THEN 'SKIPPED' WHEN 1 THEN 'SOUND' ELSE 'REREAD' END AS finding
    FROM (${message_reads})
    GROUP BY 1, 2
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY sequence_number)
              - row_number() OVER (PARTITION BY partition_id, finding ORDER BY sequence_number) AS run
    FROM findings
)
SELECT partition_id, min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence, finding,
       count(*) AS message_count, max(reads) AS max_reads
FROM runs
WHERE finding <> 'SOUND'
GROUP BY partition_id, finding, run
