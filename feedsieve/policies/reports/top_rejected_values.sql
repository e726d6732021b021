WITH failures AS (
    SELECT record_id, unnest(failed) AS check_key, to_json(policy_records) AS record
    FROM (${checked_records}) JOIN policy_records USING (record_id)
), counts AS (
    SELECT field_name, record ->> field_name AS field_value, count(DISTINCT record_id) AS records
    FROM failures JOIN (${standard_keys}) USING (check_key)
    WHERE field_name <> 'price' AND rule_name <> 'startBeforeEnd' AND field_value IS NOT NULL
    GROUP BY ALL
)
SELECT field_name,
    (row_number() OVER (PARTITION BY field_name ORDER BY records DESC, field_value))::INTEGER
        AS place,
    field_value, records
FROM counts
QUALIFY place <= 10
