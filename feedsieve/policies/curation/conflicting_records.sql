SELECT policy_number, received_at, count(*) AS records, max(record_id) AS winning_record_id,
    concat_ws(',',
        if(count(DISTINCT plate_number) > 1, 'plate_number', NULL),
        if(count(DISTINCT driver_age) > 1, 'driver_age', NULL),
        if(count(DISTINCT vehicle_make) > 1, 'vehicle_make', NULL),
        if(count(DISTINCT vehicle_year) > 1, 'vehicle_year', NULL),
        if(count(DISTINCT price) > 1, 'price', NULL),
        if(count(DISTINCT coverage_type) > 1, 'coverage_type', NULL),
        if(count(DISTINCT variant) > 1, 'variant', NULL),
        if(count(DISTINCT deductible) > 1, 'deductible', NULL),
        if(count(DISTINCT policy_start_date) > 1, 'policy_start_date', NULL),
        if(count(DISTINCT policy_end_date) > 1, 'policy_end_date', NULL)
    ) AS conflicting_fields
FROM (${checked_records})
WHERE outcome = 'ok'
GROUP BY policy_number, received_at
HAVING conflicting_fields <> ''
