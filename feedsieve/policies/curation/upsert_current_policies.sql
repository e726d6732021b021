SELECT policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price, coverage_type,
    variant, deductible, policy_start_date, policy_end_date, record_id, received_at
FROM (${checked_records})
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY received_at DESC, record_id DESC) = 1
