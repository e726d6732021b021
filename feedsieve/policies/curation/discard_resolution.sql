WITH records AS (${checked_records}), valid AS (
    SELECT policy_number, received_at, min(record_id) AS resolved_by
    FROM records
    WHERE outcome = 'ok'
    GROUP BY ALL
)
SELECT record_id,
    CASE WHEN list_contains(failed, 'policy_number.notEmpty') THEN 'untraceable'
         WHEN resolved_by IS NULL THEN 'open' ELSE 'resolved' END AS status,
    resolved_by, (epoch_us(valid.received_at) - epoch_us(discards.received_at)) // 1000000
        AS wait_seconds
FROM (FROM records WHERE outcome = 'ko') AS discards
ASOF LEFT JOIN valid
    ON discards.policy_number = valid.policy_number AND discards.received_at < valid.received_at
