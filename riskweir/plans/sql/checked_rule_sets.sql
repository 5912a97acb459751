-- The rule sets with their status; `numbers` holds the three thresholds and then the five weights.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(rules_json) THEN CASE WHEN json_type(rules_json) = 'OBJECT' THEN rules_json END END AS doc
    FROM rule_sets
), parts AS (
    SELECT *,
           json_extract(doc, ['/high_value_threshold_gbp', '/sar_score_threshold', '/edd_score_threshold',
                              '/weights/high_value_weight', '/weights/international_weight',
                              '/weights/high_risk_category_weight', '/weights/geo_mismatch_weight',
                              '/weights/velocity_weight']) AS given,
           json_extract(doc, ['/high_risk_merchant_categories', '/high_risk_countries']) AS lists
    FROM objects
), typed AS (
    SELECT *, [CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN x::DOUBLE ELSE -1 END FOR x IN given] AS numbers
    FROM parts
)
SELECT rule_set_id, valid_from, numbers, lists[1] ->> '$$[*]' AS categories, lists[2] ->> '$$[*]' AS countries,
       CASE WHEN doc IS NULL THEN 'NOT_JSON'
            WHEN list_bool_or([coalesce(json_type(x), 'NULL') = 'NULL' FOR x IN given || lists]) THEN 'MISSING_KEY'
            WHEN len(json_keys(doc, 'weights')) > 5 THEN 'UNKNOWN_KEY'
            WHEN list_min(numbers) < 0 OR numbers[3] > numbers[2]
                 OR list_bool_or([json_type(x) <> 'ARRAY' FOR x IN lists])
                 OR list_bool_or([kind <> 'VARCHAR' FOR kind IN flatten([json_type(x, '$$[*]') FOR x IN lists])])
            THEN 'BAD_VALUE'
            ELSE 'OK' END AS status
FROM typed
