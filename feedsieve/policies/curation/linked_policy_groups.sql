WITH RECURSIVE pairs AS (
    SELECT DISTINCT policy_number, plate_number FROM (${checked_records}) WHERE outcome = 'ok'
), links AS (
    SELECT DISTINCT own.policy_number AS source, other.policy_number AS target
    FROM pairs AS own JOIN pairs AS other USING (plate_number)
    WHERE plate_number <> 'XX-000'
), least_reached(policy_number, group_policy) USING KEY (policy_number) AS (
    SELECT DISTINCT policy_number, policy_number FROM pairs
    UNION ALL
    SELECT target, min(changed.group_policy)
    FROM least_reached AS changed
    JOIN links ON source = changed.policy_number
    JOIN recurring.least_reached AS known ON known.policy_number = target
    WHERE changed.group_policy < known.group_policy
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY group_policy) AS group_size FROM least_reached
