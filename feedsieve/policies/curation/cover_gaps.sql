WITH covers AS (
    FROM (${checked_records})
    WHERE outcome = 'ok' AND plate_number <> 'XX-000'
    QUALIFY row_number() OVER (
        PARTITION BY plate_number, policy_number ORDER BY received_at DESC, record_id DESC) = 1
), swept AS (
    SELECT *, max({'until': policy_end_date, 'policy': policy_number}) OVER (
        PARTITION BY plate_number ORDER BY policy_start_date, policy_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM covers
)
SELECT plate_number, covered.until AS gap_start, policy_start_date AS gap_end,
    covered.policy AS lapsed_policy, policy_number AS next_policy
FROM swept
WHERE covered.until < policy_start_date
