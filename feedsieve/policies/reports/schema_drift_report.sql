WITH judged AS (
    SELECT *, CASE
        WHEN json_key IN ('driver_age', 'vehicle_year', 'deductible')
            THEN if(json_type = 'integer', NULL, 'wrong_type')
        WHEN json_key = 'price' THEN if(json_type IN ('integer', 'decimal'), NULL, 'wrong_type')
        WHEN json_key IN ('policy_number', 'plate_number', 'vehicle_make', 'coverage_type',
            'variant',
                          'policy_start_date', 'policy_end_date')
            THEN if(json_type = 'string', NULL, 'wrong_type')
        ELSE 'unknown_key' END AS drift
    FROM (${json_members})
    WHERE json_type <> 'null'
)
SELECT sender, json_key, json_type, drift, count(*) AS line_count,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM judged LEFT JOIN deliveries USING (file_id)
WHERE drift IS NOT NULL
GROUP BY ALL
