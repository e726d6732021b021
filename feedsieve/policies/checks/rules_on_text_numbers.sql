WITH judged AS (
    SELECT line_id, [
        CASE WHEN list_contains(failed, key) THEN 'fail'
             WHEN list_contains(undecided, key) THEN 'undecided'
             ELSE 'pass' END
        FOR key IN ['driver_age.positive', 'driver_age.minAge18', 'driver_age.maxAge100',
                    'vehicle_year.validYear', 'price.validPrice', 'deductible.validDeductible']
    ] AS results
    FROM (${checked_csv_lines})
)
SELECT line_id, results[1] AS age_positive, results[2] AS age_min, results[3] AS age_max,
    results[4] AS year_valid, results[5] AS price_valid, results[6] AS deductible_valid
FROM judged
