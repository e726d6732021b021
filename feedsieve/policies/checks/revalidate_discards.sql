WITH replayed AS (
    SELECT record_id, [
        key FOR key IN failed
        IF key NOT IN ('vehicle_make.validMake', 'variant.validVariant', 'driver_age.maxAge100')
    ] AS remaining
    FROM (${checked_records})
    WHERE outcome = 'ko'
)
SELECT record_id, if(remaining = [], 'ok', 'ko') AS outcome,
    coalesce(array_to_string(remaining, ','), '') AS error_keys, remaining <> [] AS has_error_column
FROM replayed
