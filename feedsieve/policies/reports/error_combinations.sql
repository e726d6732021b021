SELECT error_keys, len(failed)::INTEGER AS checks_failed, count(*) AS records,
    count(DISTINCT policy_number) AS policies, min(record_id) AS example_record_id,
    (row_number() OVER ranked)::INTEGER AS place,
    sum(count(*)) OVER ranked / sum(count(*)) OVER () AS cumulative_share
FROM (${checked_records})
WHERE outcome = 'ko'
GROUP BY error_keys, failed
WINDOW ranked AS (ORDER BY count(*) DESC, error_keys)
