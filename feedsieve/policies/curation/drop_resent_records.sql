SELECT min(record_id) AS record_id, arg_min(file_id, record_id) AS file_id, policy_number,
    count(*) AS copies, count(DISTINCT file_id) AS files
FROM (${checked_records})
WHERE outcome = 'ok'
GROUP BY received_at, policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price,
    coverage_type, variant, deductible, policy_start_date, policy_end_date
