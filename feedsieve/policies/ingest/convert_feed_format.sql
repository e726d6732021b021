SELECT event_id, emitted_at, policy_number, vehicle IS NULL AS vehicle_missing,
    vehicle.vehicle_make AS vehicle_make, cover.price AS price, policy_end_date, other_driver_ages,
    lower(hex(seal)) AS seal_hex, remarks
FROM policy_events
