WITH plates AS (
    SELECT count(*) FILTER (contains(error_keys, 'plate_number.')) AS rejected, count(*) AS records
    FROM (${checked_records})
)
SELECT 'plates' AS dataflow, 'ok' AS outcome, records - rejected AS records FROM plates
UNION ALL SELECT 'plates', 'ko', rejected FROM plates
UNION ALL VALUES ('Plates', 'ok', NULL), ('Plates', 'ko', NULL), ('ages', 'ok', NULL),
    ('ages', 'ko', NULL)
