SELECT record_id, outcome, error_keys FROM (${checked_records})
