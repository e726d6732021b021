SELECT record_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month, vehicle_make,
    received_month = '2025-03' AS backfilled
FROM (${checked_records})
WHERE outcome = 'ok' OR backfilled AND error_keys = 'vehicle_make.validMake'
