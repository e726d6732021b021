SELECT record_id, file_id, received_at, policy_number, plate_number, driver_age, vehicle_make,
    vehicle_year, price, coverage_type, variant, deductible, policy_start_date, policy_end_date,
    strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month,
    ceil(count(*) OVER (PARTITION BY received_month) / 50000)::INT AS month_files
FROM (${checked_records})
WHERE outcome = 'ok'
