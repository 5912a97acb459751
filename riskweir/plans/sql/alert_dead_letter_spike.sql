SELECT minute_start, sum(dead_letter_count)::BIGINT AS dead_letter_count,
       first(failure_category ORDER BY dead_letter_count DESC, failure_category) AS top_category
FROM (${dead_letter_rate}) rates
GROUP BY 1
HAVING sum(rates.dead_letter_count) > 10
