WITH gaps AS (
    SELECT policy_number, received_at,
        epoch_us(received_at) - epoch_us(lag(received_at)
            OVER (PARTITION BY policy_number ORDER BY received_at))
            > 72 * 3600 * 1000000::BIGINT AS opens
    FROM (${checked_records})
    WHERE outcome = 'ko' AND trim(policy_number, ' ') <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY policy_number ORDER BY received_at)
        AS burst FROM gaps
)
SELECT policy_number, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS records
FROM numbered
GROUP BY policy_number, burst
HAVING count(*) > 1
