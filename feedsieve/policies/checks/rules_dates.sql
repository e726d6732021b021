SELECT record_id, start_time IS NOT NULL AS start_valid, end_time IS NOT NULL AS end_valid,
    CASE WHEN policy_start_date IS NULL OR policy_end_date IS NULL THEN 'fail'
         WHEN start_time IS NULL OR end_time IS NULL THEN 'undecided'
         WHEN start_time < end_time THEN 'pass'
         ELSE 'fail' END AS date_order,
    date_order = 'fail' AS order_error
FROM (${checked_records})
