SELECT record_id, file_id, outcome,
    CASE WHEN landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END AS load_run
FROM (${checked_records}) LEFT JOIN deliveries USING (file_id)
