WITH judged AS (
    SELECT line_id, CASE
        WHEN cell_count < 11 THEN 'too_few_cells'
        WHEN cell_count > 11 THEN 'too_many_cells'
        WHEN driver_age <> 'NULL'
            AND TRY_CAST(regexp_extract(driver_age, '^[+-]?[0-9]+$') AS BIGINT) IS NULL
            THEN 'bad_driver_age'
        WHEN vehicle_year <> 'NULL'
            AND TRY_CAST(regexp_extract(vehicle_year, '^[+-]?[0-9]+$') AS BIGINT) IS NULL
            THEN 'bad_vehicle_year'
        WHEN price <> 'NULL' AND NOT regexp_full_match(price, ${number_pattern}) THEN 'bad_price'
        WHEN deductible <> 'NULL'
            AND TRY_CAST(regexp_extract(deductible, '^[+-]?[0-9]+$') AS BIGINT) IS NULL
            THEN 'bad_deductible'
    END AS fault
    FROM (${csv_text_fields})
)
SELECT sender, fault, count(*) AS line_count, min(line_id) AS example_line_id
FROM judged JOIN policy_csv_lines USING (line_id) LEFT JOIN deliveries USING (file_id)
WHERE fault IS NOT NULL
GROUP BY sender, fault
