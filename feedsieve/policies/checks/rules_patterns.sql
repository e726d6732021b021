SELECT record_id,
    NOT list_contains(failed, 'plate_number.validPlate') AS plate_valid,
    NOT list_contains(failed, 'vehicle_make.validMake') AS make_valid
FROM (${checked_records})
