-- The JSON feed read against the declared types, with each line's state.
WITH typed AS (
    SELECT line_id, line_text, doc,
        doc ->> 'policy_number' AS policy_number,
        doc ->> 'plate_number' AS plate_number,
        TRY_CAST(regexp_extract(doc -> 'driver_age', '^-?[0-9]+$') AS BIGINT) AS driver_age,
        doc ->> 'vehicle_make' AS vehicle_make,
        TRY_CAST(regexp_extract(doc -> 'vehicle_year', '^-?[0-9]+$') AS BIGINT) AS vehicle_year,
        TRY_CAST((doc -> 'price')::VARCHAR AS DOUBLE) AS price,
        doc ->> 'coverage_type' AS coverage_type,
        doc ->> 'variant' AS variant,
        TRY_CAST(regexp_extract(doc -> 'deductible', '^-?[0-9]+$') AS BIGINT) AS deductible,
        doc ->> 'policy_start_date' AS policy_start_date,
        doc ->> 'policy_end_date' AS policy_end_date
    FROM (${json_objects})
)
SELECT * EXCLUDE (line_text, doc),
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN driver_age IS NULL AND (doc ->> 'driver_age') IS NOT NULL
           OR vehicle_year IS NULL AND (doc ->> 'vehicle_year') IS NOT NULL
           OR price IS NULL AND (doc ->> 'price') IS NOT NULL
           OR deductible IS NULL AND (doc ->> 'deductible') IS NOT NULL THEN 'mistyped'
         ELSE 'clean' END AS line_state,
    CASE WHEN line_state <> 'clean' THEN line_text END AS raw_line
FROM typed
