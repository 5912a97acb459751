WITH entries AS (
    SELECT list_name, list_code, coalesce(listed_from, '-infinity') AS since, coalesce(listed_until, 'infinity') AS till
    FROM risk_lists
), screened AS (
    SELECT *,
           EXISTS (FROM entries WHERE list_name = 'COUNTRY' AND list_code = country_code
                                  AND since <= event_timestamp AND event_timestamp < till) AS country_listed,
           EXISTS (FROM entries WHERE list_name = 'CATEGORY' AND upper(list_code) = upper(merchant_category)
                                  AND since <= event_timestamp AND event_timestamp < till) AS category_listed
    FROM (${current_payments})
), rescored AS (
    SELECT transaction_id, country_listed, category_listed,
           round(0.35 * risk_high_value + 0.20 * (country_listed OR is_international IS TRUE)::INT
                 + 0.20 * category_listed::INT + 0.10 * risk_geo_mismatch + 0.15 * risk_round_amount, 4) AS risk_score
    FROM screened
)
SELECT *, ${risk_label} AS risk_label FROM rescored
