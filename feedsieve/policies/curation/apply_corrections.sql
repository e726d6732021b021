WITH winners AS (
    SELECT record_id, field_name, new_value
    FROM policy_corrections
    WHERE field_name IN (SELECT field_name FROM (${standard_keys}))
    QUALIFY row_number() OVER (
        PARTITION BY record_id, field_name ORDER BY corrected_at DESC, correction_id DESC) = 1
), edited AS (
    SELECT record_id, map(list(field_name), list(new_value)) AS edits
    FROM winners GROUP BY record_id
), feed AS (
    SELECT record_id, cardinality(edits)::INTEGER AS fields_corrected, outcome AS old_outcome,
        if('policy_number' IN edits, edits['policy_number'], policy_number) AS policy_number,
        if('plate_number' IN edits, edits['plate_number'], plate_number) AS plate_number,
        if('driver_age' IN edits,
           TRY_CAST(regexp_extract(edits['driver_age'], '^[+-]?[0-9]+$') AS BIGINT),
           driver_age) AS driver_age,
        if('vehicle_make' IN edits, edits['vehicle_make'], vehicle_make) AS vehicle_make,
        if('vehicle_year' IN edits,
           TRY_CAST(regexp_extract(edits['vehicle_year'], '^[+-]?[0-9]+$') AS BIGINT),
           vehicle_year) AS vehicle_year,
        if('price' IN edits,
           TRY_CAST(regexp_extract(edits['price'], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
           price) AS price,
        if('coverage_type' IN edits, edits['coverage_type'], coverage_type) AS coverage_type,
        if('variant' IN edits, edits['variant'], variant) AS variant,
        if('deductible' IN edits,
           TRY_CAST(regexp_extract(edits['deductible'], '^[+-]?[0-9]+$') AS BIGINT),
           deductible) AS deductible,
        if('policy_start_date' IN edits, edits['policy_start_date'], policy_start_date)
            AS policy_start_date,
        if('policy_end_date' IN edits, edits['policy_end_date'], policy_end_date) AS policy_end_date
    FROM (${checked_records}) JOIN edited USING (record_id)
)
SELECT record_id, policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price,
    coverage_type, variant, deductible, policy_start_date, policy_end_date,
    fields_corrected, old_outcome, outcome, error_keys
FROM (${standard_checks})
