-- Without ingestion_dt, which is the time of the run.
SELECT outcome, policy_number, plate_number, age_number AS driver_age, vehicle_make,
    year_number AS vehicle_year, price_number AS price, coverage_type, variant,
    CASE WHEN regexp_full_match(deductible, ${number_pattern})
        THEN deductible::DOUBLE END AS deductible,
    policy_start_date, policy_end_date, error_keys
FROM (${checked_json_lines})
