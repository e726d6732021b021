SELECT unnest(if(received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', [1, 2], [2])) AS run,
    record_id, outcome, policy_number, error_keys
FROM (${checked_records})
