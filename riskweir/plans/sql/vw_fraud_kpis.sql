WITH transactions AS (${current_payments})
SELECT * FROM (${rounded_kpis})
