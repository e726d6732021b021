-- The keys of the standard checks, split into field and rule.
SELECT check_key, split_part(check_key, '.', 1) AS field_name,
    split_part(check_key, '.', 2) AS rule_name
FROM unnest([
    'policy_number.notNull', 'policy_number.notEmpty',
    'plate_number.notEmpty', 'plate_number.validPlate',
    'driver_age.notNull', 'driver_age.positive', 'driver_age.minAge18', 'driver_age.maxAge100',
    'vehicle_make.notNull', 'vehicle_make.validMake',
    'vehicle_year.notNull', 'vehicle_year.validYear',
    'price.notNull', 'price.validPrice',
    'coverage_type.notNull', 'coverage_type.validCoverage',
    'variant.notNull', 'variant.validVariant',
    'deductible.notNull', 'deductible.validDeductible',
    'policy_start_date.notNull', 'policy_start_date.validDateFormat',
    'policy_start_date.startBeforeEnd',
    'policy_end_date.notNull', 'policy_end_date.validDateFormat'
]) AS standard(check_key)
