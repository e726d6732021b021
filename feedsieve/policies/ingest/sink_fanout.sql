-- Without ingestion_dt, which is the time of the run.
SELECT unnest(['main', 'mirror', 'audit']) AS destination, record_id, policy_number, plate_number,
    price
FROM (${checked_records})
WHERE outcome = 'ok'
