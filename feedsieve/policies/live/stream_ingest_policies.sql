-- Without ingestion_dt, which is the time of processing.
WITH feed AS (${typed_json_lines})
SELECT line_id, outcome, policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price,
    coverage_type, variant, deductible, policy_start_date, policy_end_date, error_keys
FROM (${standard_checks})
