-- The JSON feed as a reader that infers types yields it, with the results of the standard checks.
-- Only deductibles are judged differently as text, which they are if any of them is not a number.
WITH objects AS (${json_objects}), feed AS (
    SELECT line_id, file_id,
        doc ->> 'policy_number' AS policy_number,
        doc ->> 'plate_number' AS plate_number,
        doc ->> 'driver_age' AS driver_age,
        doc ->> 'vehicle_make' AS vehicle_make,
        doc ->> 'vehicle_year' AS vehicle_year,
        doc ->> 'price' AS price,
        doc ->> 'coverage_type' AS coverage_type,
        doc ->> 'variant' AS variant,
        CASE WHEN bool_and(json_type(doc, 'deductible') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
            OVER ()
             THEN regexp_replace(doc ->> 'deductible', '\.0+$', '')
             ELSE doc ->> 'deductible' END AS deductible,
        doc ->> 'policy_start_date' AS policy_start_date,
        doc ->> 'policy_end_date' AS policy_end_date
    FROM objects
)
FROM (${standard_checks})
