WITH RECURSIVE files AS (
    SELECT file_id, replaces_file_id, landed_at
    FROM (
        SELECT file_id FROM deliveries
        UNION SELECT file_id FROM policy_records
        UNION SELECT replaces_file_id FROM deliveries WHERE replaces_file_id IS NOT NULL
    )
    LEFT JOIN deliveries USING (file_id)
), families(file_id, root, landed_at) AS (
    SELECT file_id, file_id, landed_at FROM files WHERE replaces_file_id IS NULL
    UNION ALL
    SELECT files.file_id, root, files.landed_at
    FROM families JOIN files ON replaces_file_id = families.file_id
), currents AS (
    SELECT file_id, first(file_id)
        OVER (PARTITION BY root ORDER BY landed_at DESC NULLS LAST, file_id DESC) AS current_file_id
    FROM families
)
SELECT record_id, file_id, policy_number, current_file_id,
    CASE WHEN current_file_id IS NULL THEN 'held'
         WHEN current_file_id = file_id THEN if(outcome = 'ok', 'published', 'discarded')
         WHEN bool_or(current_file_id = file_id) OVER equal THEN 'resent'
         ELSE 'withdrawn' END AS status
FROM (${checked_records}) LEFT JOIN currents USING (file_id)
WINDOW equal AS (
    PARTITION BY current_file_id, received_at, policy_number, plate_number, driver_age, vehicle_make,
        vehicle_year, price, coverage_type, variant, deductible, policy_start_date, policy_end_date
)
