-- Without ingestion_dt, which is the time of the run.
SELECT policy_records.*, outcome, error_keys
FROM policy_records JOIN (${checked_records}) USING (record_id)
