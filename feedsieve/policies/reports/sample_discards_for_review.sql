SELECT check_key, record_id,
    (row_number()
        OVER (PARTITION BY check_key ORDER BY sha256(check_key || ':' || record_id)))::INTEGER
        AS place,
    count(*) OVER (PARTITION BY check_key) AS population
FROM (SELECT record_id, unnest(failed) AS check_key FROM (${checked_records}))
QUALIFY place <= 20
