-- The non-blank lines of the CSV feed as eleven text fields, and how many cells each line has.
WITH split AS (
    SELECT line_id, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS cells
    FROM policy_csv_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT line_id, len(cells) AS cell_count,
    cells[1] AS policy_number, cells[2] AS plate_number, cells[3] AS driver_age,
    cells[4] AS vehicle_make, cells[5] AS vehicle_year, cells[6] AS price,
    cells[7] AS coverage_type, cells[8] AS variant, cells[9] AS deductible,
    cells[10] AS policy_start_date, cells[11] AS policy_end_date
FROM split
