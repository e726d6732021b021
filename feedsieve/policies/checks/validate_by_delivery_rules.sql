WITH applied AS (
    SELECT record_id, sets.rule_set AS applied_set,
        [key FOR key IN failed IF keys IS NULL OR list_contains(keys, key)] AS counted
    FROM (${checked_records})
    LEFT JOIN deliveries USING (file_id)
    LEFT JOIN (${rule_sets}) AS sets ON sets.rule_set = deliveries.rule_set AND usable
)
SELECT record_id, applied_set, if(counted = [], 'ok', 'ko') AS outcome,
    coalesce(array_to_string(counted, ','), '') AS error_keys
FROM applied
