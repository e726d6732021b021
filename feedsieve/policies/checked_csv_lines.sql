-- The CSV feed as text, with the results of the standard checks.
WITH feed AS (${csv_text_fields})
FROM (${standard_checks})
