WITH bodies AS (
    SELECT partition_id, sequence_number, try(decode(body)) AS text,
           CASE WHEN json_valid(text) THEN trim(text ->> 'amount_gbp', ' ') END AS amount_text,
           CASE WHEN json_valid(text) THEN lower(text ->> 'is_international') END AS flag_text
    FROM broker_messages
), lenient AS (
    SELECT * REPLACE (
               coalesce(amount_gbp, CASE WHEN regexp_full_match(amount_text, '-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
                                         THEN replace(amount_text, ',', '')::DOUBLE END) AS amount_gbp,
               coalesce(is_international, CASE flag_text WHEN 'true' THEN true WHEN 'false' THEN false END)
                   AS is_international),
           ${is_complete} AS was_complete
    FROM (${decoded_bodies})
)
SELECT partition_id, sequence_number, transaction_id, amount_gbp, is_international,
       CASE WHEN was_complete THEN 'VALID' WHEN ${is_complete} THEN 'RESCUED' ELSE 'INVALID' END AS outcome
FROM lenient
