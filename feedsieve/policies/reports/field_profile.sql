WITH records AS (
    SELECT outcome, policy_number, plate_number, driver_age::VARCHAR AS driver_age, vehicle_make,
        vehicle_year::VARCHAR AS vehicle_year, if(price = 0, 0, price)::VARCHAR AS price,
        coverage_type,
        variant, deductible::VARCHAR AS deductible, policy_start_date, policy_end_date
    FROM (${checked_records})
), cells AS (
    SELECT *, field_name IN ('driver_age', 'vehicle_year', 'price', 'deductible') AS is_numeric,
        CASE WHEN NOT is_numeric THEN length(cell)::INTEGER END AS characters,
        CASE WHEN is_numeric THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM records UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (outcome))))
)
SELECT outcome, field_name, count(*) AS records, count(*) - count(cell) AS null_values,
    count(DISTINCT cell) AS distinct_values, min(characters) AS min_length,
    max(characters) AS max_length,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number
FROM cells
GROUP BY outcome, field_name
