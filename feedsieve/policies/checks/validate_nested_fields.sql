WITH checked AS (
    SELECT event_id, concat_ws(',',
        if(driver.driver_age IS NOT NULL, NULL, 'driver.driver_age.notNull'),
        if(driver.driver_age >= 18, NULL, 'driver.driver_age.minAge18'),
        if(vehicle IS NOT NULL, NULL, 'vehicle.notNull'),
        if(regexp_full_match(vehicle.plate_number, '[A-Z]{2,3}-[0-9]{3}\r?\n?'),
           NULL, 'vehicle.plate_number.validPlate'),
        if(vehicle.vehicle_year BETWEEN 1886 AND year(current_date),
           NULL, 'vehicle.vehicle_year.validYear'),
        if(cover.price >= 1, NULL, 'cover.price.validPrice'),
        if(cover.deductible IN (100, 200, 500), NULL, 'cover.deductible.validDeductible'),
        if(policy_start_date IS NOT NULL, NULL, 'policy_start_date.validDateFormat'),
        if((policy_start_date AT TIME ZONE 'UTC') < policy_end_date,
           NULL, 'policy_start_date.startBeforeEnd'),
        if(policy_end_date IS NOT NULL, NULL, 'policy_end_date.validDateFormat')
    ) AS error_keys
    FROM policy_events
)
SELECT event_id, if(error_keys = '', 'ok', 'ko') AS outcome, error_keys FROM checked
