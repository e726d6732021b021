SELECT record_id, (end_time::DATE - start_time::DATE)::INTEGER AS term_days,
    CASE WHEN isfinite(price) AND term_days <> 0 THEN price / term_days END AS daily_price,
    year(start_time) - vehicle_year AS vehicle_age
FROM (${checked_records})
WHERE outcome = 'ok'
