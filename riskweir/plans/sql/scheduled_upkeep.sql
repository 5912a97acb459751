WITH cycles AS (
    SELECT cycle_number, (SELECT max(enqueued_time) FROM broker_messages) - to_hours(age) AS as_of
    FROM (VALUES (1, 400), (2, 200), (3, 100), (4, 0)) AS ages(cycle_number, age)
    WHERE as_of IS NOT NULL
), ages AS (
    SELECT cycle_number, as_of, timezone('UTC', as_of)::DATE - timezone('UTC', enqueued_time)::DATE AS age_days
    FROM cycles LEFT JOIN broker_messages ON enqueued_time <= as_of
), totals AS (
    SELECT cycle_number, as_of, count(*) FILTER (age_days > 90) AS expired, count(*) FILTER (age_days <= 90) AS kept
    FROM ages
    GROUP BY 1, 2
), first_arrivals AS (SELECT min(enqueued_time) AS arrived FROM (${ingest_stream}) GROUP BY transaction_id)
SELECT cycle_number, as_of, expired - lag(expired, 1, 0) OVER (ORDER BY cycle_number) AS expired_rows,
       kept AS bronze_rows, (SELECT count(*) FROM first_arrivals WHERE arrived <= as_of) AS transaction_count,
       coalesce((SELECT max(c.cycle_number) FROM cycles c WHERE c.as_of <= totals.as_of - INTERVAL 168 HOURS), 1)
           AS oldest_readable_cycle
FROM totals
