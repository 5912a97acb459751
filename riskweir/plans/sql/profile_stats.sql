SELECT count(*) AS total_rows, count(DISTINCT transaction_id) AS distinct_transactions,
       count(*) FILTER (amount_gbp >= 5000) AS high_value_rows,
       count(*) FILTER (is_international) AS international_rows,
       count(*) FILTER (NOT ${is_complete}) AS incomplete_rows,
       100 * high_value_rows / nullif(total_rows, 0) AS high_value_pct,
       100 * international_rows / nullif(total_rows, 0) AS international_pct,
       100 * incomplete_rows / nullif(total_rows, 0) AS incomplete_pct
FROM payments
