WITH feed AS (
    SELECT count(*) AS records,
        'record_id,file_id,received_at,policy_number,plate_number,driver_age,vehicle_make,'
        || 'vehicle_year,price,coverage_type,variant,deductible,policy_start_date,policy_end_date'
            AS names
    FROM policy_records
)
SELECT 'no_entries' AS step_name, records AS accepted, 0::BIGINT AS rejected,
    names AS accepted_columns, names AS rejected_columns
FROM feed
UNION ALL
SELECT 'no_rules', records, 0, names, names || ',validation_errors' FROM feed
