-- The rows of a relation named feed, typed or text, with the results of the standard checks:
-- failed and undecided (lists of keys), error_keys and outcome.
WITH readings AS (
    SELECT *,
        CASE WHEN typeof(driver_age) <> 'VARCHAR'
                OR regexp_full_match(driver_age::VARCHAR, ${number_pattern})
             THEN TRY_CAST(driver_age AS DOUBLE) END AS age_number,
        CASE WHEN typeof(vehicle_year) <> 'VARCHAR'
                OR regexp_full_match(vehicle_year::VARCHAR, ${number_pattern})
             THEN TRY_CAST(vehicle_year AS DOUBLE) END AS year_number,
        CASE WHEN typeof(price) <> 'VARCHAR'
                OR regexp_full_match(price::VARCHAR, ${number_pattern})
             THEN TRY_CAST(price AS DOUBLE) END AS price_number,
        CASE WHEN regexp_full_match(policy_start_date, ${time_pattern})
             THEN TRY_CAST(policy_start_date AS TIMESTAMP) END AS start_time,
        CASE WHEN regexp_full_match(policy_end_date, ${time_pattern})
             THEN TRY_CAST(policy_end_date AS TIMESTAMP) END AS end_time
    FROM feed
), results AS (
    SELECT *, [
        {'key': 'policy_number.notNull', 'holds': policy_number IS NOT NULL},
        {'key': 'policy_number.notEmpty', 'holds': trim(coalesce(policy_number, ''), ' ') <> ''},
        {'key': 'plate_number.notEmpty', 'holds': trim(coalesce(plate_number, ''), ' ') <> ''},
        {'key': 'plate_number.validPlate', 'holds': regexp_full_match(
            coalesce(plate_number, ''), '[A-Z]{2,3}-[0-9]{3}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')},
        {'key': 'driver_age.notNull', 'holds': driver_age IS NOT NULL},
        {'key': 'driver_age.positive', 'holds': driver_age IS NOT NULL AND age_number > 0},
        {'key': 'driver_age.minAge18', 'holds': driver_age IS NOT NULL AND age_number >= 18},
        {'key': 'driver_age.maxAge100', 'holds': driver_age IS NOT NULL AND age_number <= 100},
        {'key': 'vehicle_make.notNull', 'holds': vehicle_make IS NOT NULL},
        {'key': 'vehicle_make.validMake', 'holds': trim(coalesce(vehicle_make, ''), ' ') <> ''
            AND regexp_full_match(vehicle_make, '[A-Za-z \t\n\v\f\r-]+[\x{85}\x{2028}\x{2029}]?')},
        {'key': 'vehicle_year.notNull', 'holds': vehicle_year IS NOT NULL},
        {'key': 'vehicle_year.validYear',
         'holds': vehicle_year IS NOT NULL AND year_number BETWEEN 1886 AND year(current_date)},
        {'key': 'price.notNull', 'holds': price IS NOT NULL},
        {'key': 'price.validPrice', 'holds': price IS NOT NULL AND price_number >= 1},
        {'key': 'coverage_type.notNull', 'holds': coverage_type IS NOT NULL},
        {'key': 'coverage_type.validCoverage',
         'holds': coalesce(coverage_type IN ('MTPL', 'Limited Casco', 'Casco'), false)},
        {'key': 'variant.notNull', 'holds': variant IS NOT NULL},
        {'key': 'variant.validVariant',
         'holds': coalesce(variant IN ('Compact', 'Basic', 'Comfort', 'Premium'), false)},
        {'key': 'deductible.notNull', 'holds': deductible IS NOT NULL},
        {'key': 'deductible.validDeductible',
         'holds': coalesce(deductible::VARCHAR IN ('100', '200', '500'), false)},
        {'key': 'policy_start_date.notNull', 'holds': policy_start_date IS NOT NULL},
        {'key': 'policy_start_date.validDateFormat', 'holds': start_time IS NOT NULL},
        {'key': 'policy_start_date.startBeforeEnd',
         'holds': policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL
                  AND start_time < end_time},
        {'key': 'policy_end_date.notNull', 'holds': policy_end_date IS NOT NULL},
        {'key': 'policy_end_date.validDateFormat', 'holds': end_time IS NOT NULL}
    ] AS checks
    FROM readings
)
SELECT * EXCLUDE (checks),
    [c.key FOR c IN checks IF NOT c.holds] AS failed,
    [c.key FOR c IN checks IF c.holds IS NULL] AS undecided,
    coalesce(array_to_string(failed, ','), '') AS error_keys,
    CASE WHEN len(failed) = 0 THEN 'ok' ELSE 'ko' END AS outcome
FROM results
