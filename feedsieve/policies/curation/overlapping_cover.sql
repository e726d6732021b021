WITH covers AS (
    SELECT DISTINCT ON (plate_number, policy_number)
        plate_number, policy_number, record_id, start_time, end_time
    FROM (${checked_records})
    WHERE outcome = 'ok' AND plate_number <> 'XX-000'
    ORDER BY received_at DESC, record_id DESC
)
SELECT own.plate_number, own.policy_number, own.record_id, count(*) AS overlap_count,
    min(other.policy_number) AS first_other_policy
FROM covers AS own JOIN covers AS other
    ON own.plate_number = other.plate_number AND own.policy_number <> other.policy_number
   AND own.start_time < other.end_time AND other.start_time < own.end_time
GROUP BY ALL
