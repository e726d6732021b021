WITH judged AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
        OR coalesce(end_time > TIMESTAMP '2025-01-01 00:00:00', false) AS live
    FROM (${checked_records})
)
SELECT record_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month,
    policy_number, policy_end_date, outcome, error_keys
FROM judged
QUALIFY live OR trim(policy_number, ' ') <> '' AND bool_or(live) OVER (PARTITION BY policy_number)
