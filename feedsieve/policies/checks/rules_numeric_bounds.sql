SELECT record_id,
    coalesce(driver_age > 0, false) AS age_positive,
    coalesce(driver_age >= 18, false) AS age_min,
    coalesce(driver_age <= 100, false) AS age_max,
    coalesce(vehicle_year BETWEEN 1886 AND year(current_date), false) AS year_valid,
    coalesce(price >= 1, false) AS price_valid
FROM policy_records
