-- Without payload, whose JSON layout is free.
SELECT record_id, CASE WHEN trim(policy_number, ' ') <> '' THEN policy_number END AS message_key,
    sender, error_keys
FROM (${checked_records}) LEFT JOIN deliveries USING (file_id)
WHERE outcome = 'ko'
