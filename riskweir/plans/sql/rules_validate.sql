SELECT rule_set_id, status, sound[1] AS high_value_threshold_gbp, sound[2] AS sar_score_threshold,
       sound[3] AS edd_score_threshold, list_sum(sound[4:8]) AS weight_sum
FROM (SELECT *, CASE WHEN status = 'OK' THEN numbers END AS sound FROM (${checked_rule_sets}))
