WITH records AS (${checked_records}), failures(record_id, field, rule) AS (
    SELECT record_id, 'policy_number', 'notEmpty' FROM records
    WHERE list_contains(failed, 'policy_number.notEmpty')
    UNION ALL
    SELECT record_id, 'policy_number', 'digitsOnly' FROM records
    WHERE NOT regexp_full_match(coalesce(policy_number, ''), '[0-9]+')
    UNION ALL
    SELECT record_id, 'vehicle_year', 'builtBeforeStart' FROM records
    WHERE vehicle_year IS NULL OR vehicle_year > year(start_time)
    UNION ALL
    SELECT record_id, 'price', 'validPrice'
    FROM records WHERE list_contains(failed, 'price.validPrice')
    UNION ALL
    SELECT record_id, 'price', 'maxPriceMillion' FROM records
    WHERE price IS NULL OR isnan(price) OR price > 1000000
)
SELECT record_id, field || '.' || rule AS check_key,
    format('Field ''{}'' failed rule ''{}''', field, rule) AS message
FROM failures
