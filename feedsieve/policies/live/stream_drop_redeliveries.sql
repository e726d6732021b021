SELECT DISTINCT event_id, emitted_at, policy_number, driver.driver_age AS driver_age,
    vehicle.plate_number AS plate_number, cover.price AS price
FROM policy_events
