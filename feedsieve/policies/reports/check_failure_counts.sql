WITH failures AS (
    SELECT unnest(failed) AS check_key, len(failed) AS causes, to_json(policy_records) AS record
    FROM (${checked_records}) JOIN policy_records USING (record_id)
)
SELECT check_key, count(causes) AS failed,
    count(causes) FILTER ((record ->> field_name) IS NULL) AS failed_on_null,
    count(*) FILTER (causes = 1) AS sole_cause,
    count(causes) / nullif((SELECT count(*) FROM policy_records), 0) AS failed_share
FROM (${standard_keys}) LEFT JOIN failures USING (check_key)
GROUP BY check_key
