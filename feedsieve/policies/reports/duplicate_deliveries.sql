WITH contents AS (
    SELECT file_id, json_array(
        epoch_us(received_at), policy_number, plate_number, driver_age, vehicle_make, vehicle_year,
        price, coverage_type, variant, deductible, policy_start_date, policy_end_date
    )::VARCHAR AS content
    FROM policy_records
    UNION ALL
    SELECT file_id, 'line ' || line_text
    FROM (FROM policy_json_lines UNION ALL FROM policy_csv_lines)
    WHERE trim(line_text, ' ') <> ''
), files AS (
    SELECT file_id, list(content ORDER BY content) AS content FROM contents GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id,
    len(content) AS records, replaces_file_id IS NOT NULL AS announced
FROM files LEFT JOIN deliveries USING (file_id)
QUALIFY file_id > original_file_id
