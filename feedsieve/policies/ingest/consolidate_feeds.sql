WITH landed AS (
    SELECT 'parquet' AS origin, record_id AS source_id, * FROM policy_records
    UNION ALL BY NAME
    SELECT 'json' AS origin, line_id AS source_id, *
    FROM policy_json_lines JOIN (${typed_json_lines}) USING (line_id)
    UNION ALL BY NAME
    SELECT 'csv' AS origin, line_id AS source_id, *
    FROM policy_csv_lines LEFT JOIN (${typed_csv_lines}) USING (line_id)
    WHERE trim(line_text, ' ') <> ''
    UNION ALL BY NAME
    SELECT DISTINCT 'events' AS origin, event_id AS source_id, policy_number, driver.*, vehicle.*,
        cover.price::DOUBLE AS price, cover.coverage_type AS coverage_type, cover.variant AS variant,
        TRY_CAST(if(cover.deductible = floor(cover.deductible), cover.deductible, NULL) AS BIGINT)
            AS deductible,
        strftime(policy_start_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS policy_start_date,
        strftime(policy_end_date, '%Y-%m-%d 00:00:00') AS policy_end_date
    FROM policy_events
), feed AS (
    SELECT landed.*, sender FROM landed LEFT JOIN deliveries USING (file_id)
)
SELECT origin AS feed, source_id, sender, policy_number, plate_number, driver_age, vehicle_make,
    vehicle_year, price, coverage_type, variant, deductible, policy_start_date, policy_end_date,
    outcome, error_keys
FROM (${standard_checks})
