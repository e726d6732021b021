WITH accepted AS (
    FROM (${checked_records}) LEFT JOIN deliveries USING (file_id) WHERE outcome = 'ok'
), old AS (
    SELECT DISTINCT ON (policy_number) * FROM accepted
    WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    ORDER BY received_at DESC, record_id DESC
), new AS (
    SELECT DISTINCT ON (policy_number) * FROM accepted ORDER BY received_at DESC, record_id DESC
)
SELECT policy_number, if(old.record_id IS NULL, 'added', 'changed') AS change_type,
    old.record_id AS old_record_id, new.record_id AS new_record_id,
    concat_ws(',',
        if(old.plate_number <> new.plate_number, 'plate_number', NULL),
        if(old.driver_age <> new.driver_age, 'driver_age', NULL),
        if(old.vehicle_make <> new.vehicle_make, 'vehicle_make', NULL),
        if(old.vehicle_year <> new.vehicle_year, 'vehicle_year', NULL),
        if(old.price <> new.price, 'price', NULL),
        if(old.coverage_type <> new.coverage_type, 'coverage_type', NULL),
        if(old.variant <> new.variant, 'variant', NULL),
        if(old.deductible <> new.deductible, 'deductible', NULL),
        if(old.policy_start_date <> new.policy_start_date, 'policy_start_date', NULL),
        if(old.policy_end_date <> new.policy_end_date, 'policy_end_date', NULL)
    ) AS changed_fields
FROM new LEFT JOIN old USING (policy_number)
WHERE change_type = 'added' OR changed_fields <> ''
