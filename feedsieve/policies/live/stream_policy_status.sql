SELECT policy_number, count(*) FILTER (outcome = 'ok') AS accepted,
    count(*) FILTER (outcome = 'ko') AS rejected,
    last(record_id ORDER BY received_at, record_id) FILTER (outcome = 'ok') AS current_record_id,
    last(price ORDER BY received_at, record_id) FILTER (outcome = 'ok') AS current_price,
    last(outcome ORDER BY received_at, record_id) = 'ko' AS needs_attention
FROM (${checked_records})
WHERE trim(policy_number, ' ') <> ''
GROUP BY policy_number
