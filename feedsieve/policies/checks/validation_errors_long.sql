SELECT record_id, check_key, error_no::INTEGER AS error_no,
    format('Field ''{}'' failed rule ''{}''', split_part(check_key, '.', 1),
        split_part(check_key, '.', 2))
        AS message
FROM (
    SELECT record_id, unnest(failed) AS check_key, generate_subscripts(failed, 1) AS error_no
    FROM (${checked_records})
)
