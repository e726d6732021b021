-- The lines of the CSV feed that have eleven cells of the declared types, as typed records.
WITH cells AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, cell_count)), 'NULL') AS '\0'
    FROM (${csv_text_fields})
    WHERE cell_count = 11
)
SELECT * REPLACE (
    TRY_CAST(driver_age AS BIGINT) AS driver_age, TRY_CAST(vehicle_year AS BIGINT) AS vehicle_year,
    TRY_CAST(price AS DOUBLE) AS price, TRY_CAST(deductible AS BIGINT) AS deductible)
FROM cells
WHERE coalesce(regexp_full_match(price, ${number_pattern}), true)
  AND list_bool_and([
      cell IS NULL OR regexp_full_match(cell, '[+-]?[0-9]+')
          AND TRY_CAST(cell AS BIGINT) IS NOT NULL
      FOR cell IN [driver_age, vehicle_year, deductible]
  ])
