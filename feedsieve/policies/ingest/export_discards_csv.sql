SELECT record_id, policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price,
    coverage_type, variant, deductible, policy_start_date, policy_end_date, error_keys
FROM (${checked_records})
WHERE outcome = 'ko'
